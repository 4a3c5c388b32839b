"""Small synthetic corpora and reference implementations shared across tests."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict
from os.path import commonprefix

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import create_map, lit

from classwright.llm.tables import DOCUMENTS
from classwright.session import create_local_df

# Names that collide (case-insensitively) with operators' internal columns, and names that need quoting in Spark.
COLLIDING_COLUMN_NAMES = [
    "key",
    "_key",
    "_NUMBER",
    "_quota",
    "_salt",
    "fingerprint",
    "shard",
    "score",
    "size",
    "copies",
    "other_0",
]
COLLIDING_COLUMN_NAMES += [
    "edition",
    "document",
    "n_words",
    "host",
    "rule",
    "length",
    "ids",
    "vector",
    "dimensions",
    "a.b",
    "c`d",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def prose(seed, n_words):
    """Generate random text that shares no word sequence with the text of any other seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfghklmnprtaeoué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return (id, text, source) rows covering nulls, blanks, a very long text, duplicate rows and duplicate ids."""
    shared_text = prose("shared", 70)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "One", "b"),
        (5, "two\u00a0joined\u2003words \x1c \x00 ÉÀ İΣ 😀", "é"),
        (6, prose("long", 60_000), "b"),
        (7, shared_text, "a"),
        (7, shared_text, "a"),
        (7, prose("other edition", 90), "b"),
        (8, f"  {shared_text.upper()}\n", None),
        (9, f"{prose('lead', 5)}\n\n{shared_text}\t{prose('tail', 3)} ", "a"),
        (None, shared_text, "b"),
        (None, prose("orphan", 60), None),
        (None, None, None),
        (-(2**63), prose("lowest", 55), "a"),
        (2**63 - 1, prose("lowest", 55), "a"),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) or (id, text, source) rows."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS.schema).coalesce(3)


def with_colliding_columns(frame):
    return frame.select(
        "*",
        *[create_map(lit("k"), lit(1)).alias(name) for name in COLLIDING_COLUMN_NAMES],
    )


def stored(data_dir, table_name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def bag(frame, *columns):
    """Collect a DataFrame's rows into a multiset."""
    return Counter(map(tuple, (frame.select(*columns) if columns else frame).collect()))


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = len(commonprefix([left, right]))
    return (
        left != right
        and longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(left) == len(right)) :]
    )


def reference_spelling_variants(counts):
    """Find spelling variants, blocking on the first or last two letters, which words one edit apart must share."""
    counts = {word: n for word, n in counts.items() if len(word or "") >= 5 and n >= 3}
    words_by_affix = defaultdict(set)
    for word in counts:
        words_by_affix[word[:2], ""].add(word)
        words_by_affix["", word[-2:]].add(word)
    neighbours, corrections = {}, {}
    for word, n in counts.items():
        neighbours[word] = [
            other
            for other in words_by_affix[word[:2], ""] | words_by_affix["", word[-2:]]
            if is_one_edit_apart(word, other)
        ]
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            most_frequent if counts.get(most_frequent, 0) >= 2 * n else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    rows = [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    ]
    return Counter(rows)


def reference_multiset_hash(text, n_lanes=256):
    sums = [0] * n_lanes
    for paragraph, count in Counter(
        filter(None, re.split("[\r\n]", text or ""))
    ).items():
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(n_lanes):
            lane_hash = xxhash.xxh64_digest(
                digest, xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
            )[:2]
            sums[lane] += count * int.from_bytes(lane_hash, signed=True)
    return "".join(f"{lane_sum % 2**32:08x}" for lane_sum in sums)
