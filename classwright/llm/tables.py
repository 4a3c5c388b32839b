"""Table definitions for a text corpus."""

from classwright.sources.tables import Table

DOCUMENTS = Table(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
LABELS = Table("labels", "doc_id long, quality int, toxic int")
PAGES = Table("pages", "page_id long, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id long, embedding array<float>")
