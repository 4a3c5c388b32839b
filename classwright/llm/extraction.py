"""Main text extraction from web pages using a conditional random field (CRF) over their leaf blocks.

A *labelled page* is a row with ``html`` and ``main_text`` columns. Blocks in ``main_text`` are separated by blank lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, octet_length, xxhash64

from classwright.functions.draws import DEFAULT_SEED, random_bits
from classwright.llm.arrays import concat_ranges
from classwright.llm.chain_crf import LabelledSequences, viterbi
from classwright.llm.composed_pages import composed_page
from classwright.llm.html_blocks import (
    Ancestry,
    Block,
    ancestry_features,
    are_siblings,
    describe,
    extract_leaf_blocks,
)
from classwright.llm.rows import quoted_col
from classwright.llm.words import chunks
from classwright.session import create_local_df
from classwright.sources.folders import read_metadata, write_metadata

BLOCK_SEPARATOR = "\n\n"

_LABELLED_SCHEMA = "html string, main_text string"
_EXAMPLE = pa.struct(
    {"label": pa.int32(), "link": pa.int32(), "features": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained CRF model. Its feature vocabulary is fixed, so it has at most a few hundred weights."""

    weights: Mapping[str, float]
    transitions: list

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BlockLabeller:
        """Load a model written by :meth:`save`."""
        return cls(**read_metadata(spark, path, "field"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_metadata(spark, path, "field", asdict(self))

    def extract(
        self,
        pages: DataFrame,
        id_column: str = "page_id",
        url: str = "url",
        html: str = "html",
    ) -> DataFrame:
        """Return each row's ``page_id``, ``url``, main ``text`` and text length ``n_chars``.

        The text consists of the blocks that Viterbi decoding labels as content, in document order and joined by blank
        lines. Null or empty HTML, or a page without content, yields an empty string. Malformed HTML is parsed on a
        best-effort basis, and long pages are not truncated. Null ids, null URLs and duplicate rows are preserved,
        extra columns are ignored, and empty input produces empty output. No shuffle is required.
        """
        columns = (
            quoted_col(id_column).alias("page_id"),
            quoted_col(url).alias("url"),
            quoted_col(html).alias("text"),
        )
        html_df = pages.select(*columns)
        extracted = html_df.mapInArrow(
            partial(_extract_main_text, self), html_df.schema
        )
        return extracted.withColumn("n_chars", length("text").cast("long"))


@dataclass(frozen=True)
class BlockLabellerTrainer:
    """Training configuration. Samples up to ``max_pages`` labelled pages by hash, each at most ``max_page_bytes``."""

    max_pages: int = 1200
    max_page_bytes: int = 128 << 10
    steps: int = 120
    penalty: float = 0.3
    seed: int = DEFAULT_SEED

    def sample(self, pages: DataFrame, size: int) -> DataFrame:
        """Sample up to ``size`` rows whose ``html`` is at most ``max_page_bytes`` long."""
        eligible = pages.filter(octet_length("html") <= self.max_page_bytes)
        return eligible.orderBy(
            random_bits("labelled pages", "html", seed=self.seed)
        ).limit(size)

    def fit_unlabelled(self, pages: DataFrame, html: str = "html") -> BlockLabeller:
        """Train without annotations, on pages weakly labelled by their markup and three times as many synthetic ones."""
        labelled = label_by_markup(
            self.sample(
                pages.select(quoted_col(html).alias("html")), self.max_pages // 4
            )
        )
        synthetic = map(composed_page, range(self.max_pages - self.max_pages // 4))
        rows = [(markup, BLOCK_SEPARATOR.join(blocks)) for markup, blocks in synthetic]
        return self.fit(
            labelled.union(create_local_df(pages.sparkSession, rows, _LABELLED_SCHEMA))
        )

    def fit(self, labelled: DataFrame) -> BlockLabeller:
        """Train on labelled pages, dropping rows with a null in either column. Raises if no page contains text."""
        pages = self.sample(
            labelled.select("html", "main_text").dropna(), self.max_pages
        )
        pages = pages.withColumn("order", xxhash64("html", "main_text"))
        schema = "order long, blocks array<struct<label: int, link: int, features: array<string>>>"
        partitioned = pages.repartition(
            labelled.sparkSession.sparkContext.defaultParallelism
        )
        examples = (
            partitioned.mapInArrow(_build_examples, schema)
            .toArrow()
            .sort_by("order")["blocks"]
            .combine_chunks()
        )
        label, link, features = examples.flatten().flatten()
        if not len(label):
            raise ValueError("no labelled page holds any text")

        encoded = features.flatten().dictionary_encode()
        position = concat_ranges(0, pc.list_value_length(examples).to_numpy())
        arrays = (
            values.to_numpy()
            for values in (
                link,
                label,
                features.value_parent_indices(),
                encoded.indices,
            )
        )
        weights, transitions = LabelledSequences(position, *arrays).fit(
            self.steps, self.penalty
        )
        feature_weights = dict(
            zip(encoded.dictionary.to_pylist(), weights.tolist(), strict=True)
        )
        return BlockLabeller(feature_weights, transitions.tolist())


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Derive labelled pages from those that have an ``article`` element, without manual annotation.

    The main text is the article's text, excluding any parts marked as boilerplate. Pages where a class name or id
    makes this ambiguous are dropped.
    """
    return pages.select(quoted_col(html).alias("html")).mapInArrow(
        _label_batches, _LABELLED_SCHEMA
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_article(html: str | None) -> str:
        blocks = [
            block
            for block in extract_leaf_blocks(html)
            if "article" in block.ancestry.tags
        ]
        is_unambiguous = not any(block.ancestry.doubts for block in blocks)
        return BLOCK_SEPARATOR.join(
            block.text for block in blocks if is_unambiguous and block.ancestry.is_plain
        )

    for chunk in chunks(batches, "html"):
        texts = pa.array(map(extract_article, chunk["html"].to_pylist()), pa.string())
        yield chunk.append_column("main_text", texts).filter(pc.not_equal(texts, ""))


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_example(page: dict) -> list[tuple]:
        blocks = extract_leaf_blocks(page["html"])
        features = [
            [*ancestry_features(ancestry), *block_features]
            for ancestry, block_features in describe(blocks)
        ]
        return list(
            zip(
                _label_blocks(blocks, page["main_text"]),
                [0, *_links(blocks)],
                features,
                strict=False,
            )
        )

    for chunk in chunks(batches, "html"):
        blocks = pa.array(map(build_example, chunk.to_pylist()), pa.list_(_EXAMPLE))
        yield pa.record_batch({"order": chunk["order"], "blocks": blocks})


def _label_blocks(blocks: list[Block], main_text: str) -> list[int]:
    """Label the blocks found in the main text. For duplicate text, blocks not marked as boilerplate match first."""
    unmatched = Counter(
        " ".join(text.split()) for text in main_text.split(BLOCK_SEPARATOR)
    )
    labels = [0] * len(blocks)
    for index in sorted(
        range(len(blocks)),
        key=lambda i: (not blocks[i].ancestry.is_plain, blocks[i].link_share),
    ):
        labels[index] = int(unmatched[blocks[index].text] > 0)
        unmatched[blocks[index].text] -= 1
    return labels


def _links(blocks: list[Block]) -> list[int]:
    return [int(are_siblings(*neighbours)) for neighbours in pairwise(blocks)]


def _extract_main_text(
    model: BlockLabeller, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1 << 16)
    def score(ancestry: Ancestry, block_features: tuple[str, ...]) -> float:
        return sum(
            model.weights.get(name, 0.0)
            for name in (*ancestry_features(ancestry), *block_features)
        )

    def extract_text(html: str | None) -> str:
        blocks = extract_leaf_blocks(html)
        labels = viterbi(
            [score(*description) for description in describe(blocks)],
            _links(blocks),
            model.transitions,
        )
        return BLOCK_SEPARATOR.join(
            block.text for block, label in zip(blocks, labels, strict=True) if label
        )

    for chunk in chunks(batches):
        yield chunk.set_column(
            2,
            "text",
            pa.array(map(extract_text, chunk["text"].to_pylist()), pa.string()),
        )
