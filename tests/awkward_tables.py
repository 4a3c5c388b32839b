"""Small tables of edge cases: nulls, duplicates, hot keys, ties, malformed arrays and extreme values.

All data, including the corrupted CSV text, is synthetic.
"""

import math
import random
import shutil
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from classwright.datasets.applicants import CATEGORIES, FORM_COLUMN_TYPES
from classwright.datasets.samples import EMOTIONS

MODEL_TABLES = ("model_catalog", "linear_terms", "tree_nodes", "network_layers")
NULL_OR_NON_FINITE = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "phd",
        " PhD",
        "Master’s",
        "null",
        "N/A",
        "#note",
        "técnico",
        "\U0001f393",
        "Ａ",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        'both\\"',
        "end\\",
        "two\nlines",
        "dos\r\nlines",
        "cr\r",
        "\ttab ",
    ),
)
VALID_CSV_RECORD = (
    "40,52000,7,5,0.25,1,0,30000,2100,9000,15000,36,680,PhD,Employed,Single,1"
)
EDGE_CASE_CSV_FIELDS = (
    *(
        "",
        '""',
        '"7"',
        "-0",
        "007",
        "+7",
        " 7",
        "7 ",
        "7.5",
        "7.",
        ".5",
        "1e3",
        "NaN",
        "-",
        "٧",
        "7\n",
    ),
    *(
        "9" * 18,
        "9" * 19,
        '"a,b"',
        '"a""b"',
        'a"b',
        '"a"b',
        '"open',
        '"two\nlines"',
        "bare\nbreak",
    ),
    '"' + "x," * 9000 + '"',
)


def write(output_dir, source_dir):
    """Write all tables to ``output_dir``, copying the saved models and the catalog from ``source_dir``."""
    for name, rows in _generate_data_tables(random.Random(7)).items():
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet",
            row_group_size=50,
        )
    return _add_model_tables(output_dir, source_dir)


def write_empty_tables(output_dir, source_dir):
    """Write empty data tables with the same schemas, and copy the saved models."""
    for name in _generate_data_tables(random.Random(7)):
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return _add_model_tables(output_dir, source_dir)


def _add_model_tables(output_dir, source_dir):
    for name in MODEL_TABLES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_data_tables(rng):
    tables = {
        "applicants": _add_skewed_duplicates(rng, _generate_applicants(rng)),
        "applicant_lines": _add_skewed_duplicates(rng, _generate_csv_lines(rng)),
        "emotion_clips": _generate_samples(
            rng,
            ("clip_id", "speaker_id", "recorded_at", "emotion", "cells"),
            (132, 100),
            EMOTIONS,
            EDGE_CASE_STRINGS[:12],
            40,
        ),
        "digit_images": _generate_samples(
            rng,
            ("image_id", "writer_id", "scanned_at", "digit", "pixels"),
            (8, 8),
            range(9),
            (None, -1, 10),
            70,
        ),
        "credit_predictions": _add_skewed_duplicates(
            rng, _generate_credit_predictions(rng)
        ),
        "digit_predictions": _add_skewed_duplicates(
            rng, _generate_class_predictions(rng, "image_id", 10, 75)
        ),
        "emotion_predictions": _add_skewed_duplicates(
            rng, _generate_class_predictions(rng, "clip_id", 8, 45)
        ),
        "training_epochs": _generate_epoch_log(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_skewed_duplicates(rng, rows):
    """Duplicate a tenth of the rows once, and repeat one row until it makes up about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_timestamp(rng):
    offset = timedelta(
        hours=rng.choice([-24, 0, 11, 13]), microseconds=rng.choice([-1, 0])
    )
    return datetime(2026, 1, 2, tzinfo=UTC) + offset


def _generate_applicants(rng):
    rows = []
    for application_id in range(360):
        form = {name: rng.randrange(1, 12) for name in FORM_COLUMN_TYPES}
        form |= {
            name: rng.randrange(500, 90_000, 500)
            for name in ("income", "total_debt", "savings", "loan_amount")
        }
        form |= {
            name: rng.choice(categories) for name, categories in CATEGORIES.items()
        }
        form |= {"credit_utilisation": rng.random(), "num_defaults": rng.randrange(2)}
        form["creditworthy"] = rng.choice([0, 0, 1])
        form["credit_score"] = (
            700 if form["creditworthy"] else rng.randrange(300, 901, 20)
        )
        metadata = {
            "application_id": application_id,
            "lender_id": rng.choice([None, 1, 2]),
            "submitted_at": _random_timestamp(rng),
        }
        rows.append(metadata | form)
    for row in rows[1:40]:
        row.update(
            {name: rows[1][name] for name in FORM_COLUMN_TYPES}
            | {"creditworthy": 1, "credit_score": 700}
        )
    edge_cases = [
        *((name, None) for name in FORM_COLUMN_TYPES),
        *(
            ("credit_utilisation", value)
            for value in (*NULL_OR_NON_FINITE, -0.0, 1e-300)
        ),
        *((name, text) for name in CATEGORIES for text in EDGE_CASE_STRINGS),
        *(("income", value) for value in (0, -1, -12, 1)),
        *(("num_late_payments", value) for value in (-1, 8, 9)),
        *(("creditworthy", value) for value in (-1, 2, None, None)),
        *(
            ("total_debt", -1),
            ("total_debt", -600),
            ("loan_duration_months", 0),
            ("loan_amount", 2**62),
        ),
    ]
    for row, (name, value) in zip(rows[40:], edge_cases, strict=False):
        row[name] = value
    return rows


def _generate_csv_lines(rng):
    fields = VALID_CSV_RECORD.split(",")
    texts = [VALID_CSV_RECORD] * 20
    texts += [
        None,
        "",
        ",".join(FORM_COLUMN_TYPES),
        "," * 16,
        "," * 17,
        VALID_CSV_RECORD[:-2],
        VALID_CSV_RECORD.replace(",", ";"),
    ]
    texts += [
        ",".join([*fields[:index], value, *fields[index + 1 :]])
        for index in (0, 4, 13, 16)
        for value in EDGE_CASE_CSV_FIELDS
    ]
    application_ids = [None, *range(345, 375)]
    return [
        {
            "line_id": line_id,
            "application_id": rng.choice(application_ids),
            "sent_at": _random_timestamp(rng),
            "csv_text": text,
        }
        for line_id, text in enumerate(texts)
    ]


def _generate_samples(rng, columns, shape, classes, invalid_labels, n_rows):
    size = math.prod(shape)
    rows = []
    for sample_id in range(n_rows):
        values = [float(rng.randrange(17)) for _ in range(size)]
        fields = (
            sample_id,
            rng.choice([None, 1, 1, 2, 3]),
            _random_timestamp(rng),
            classes[sample_id % len(classes)],
            values,
        )
        rows.append({**dict(zip(columns, fields, strict=True)), "shape": list(shape)})
    *_, label_column, values = columns
    height, width = shape
    invalid_shapes = (
        None,
        [],
        [size],
        [2, size // 2],
        [height, None],
        [-height, -width],
        [2**30, 2**30],
        [*shape, 1],
    )
    edge_cases = [
        *((label_column, value) for value in invalid_labels),
        *(("shape", value) for value in invalid_shapes),
        *((values, value) for value in (None, [], [1.0] * (size - 1), [0.0] * size)),
        *((values, [1.0] * (size - 1) + [value]) for value in NULL_OR_NON_FINITE),
    ]
    for row, (name, value) in zip(rows, edge_cases, strict=False):
        row[name] = value
    rows[-1][values] = rows[-2][values]
    return rows


def _generate_credit_predictions(rng):
    scores = [
        *NULL_OR_NON_FINITE,
        0.0,
        -0.0,
        0.5,
        0.5,
        1.0,
        -3.0,
        7.0,
        *(1 - rng.random() * 1e-12 for _ in range(20)),
    ]
    model_ids = [101, 102, 106, 999]
    rows = [
        (rng.choice(model_ids), rng.choice([0, rng.randrange(380)]), rng.choice(scores))
        for _ in range(600)
    ]
    rows += [
        (103, application_id, score)
        for model_id, application_id, score in rows
        if model_id == 102
    ]
    rows += [(104, 1, 0.2), (111, 2, 0.9)]
    return _build_prediction_log(rng, [(101, 3, 0.7), *rows], "application_id", "score")


def _generate_class_predictions(rng, id_column, n_classes, n_samples):
    malformed_outputs = [
        None,
        [],
        [0.5] * (n_classes + 1),
        *([0.1] * (n_classes - 1) + [value] for value in NULL_OR_NON_FINITE),
    ]
    outputs = [
        [rng.choice([0.0, 0.1, 0.1, 0.3]) for _ in range(n_classes)] for _ in range(300)
    ] + malformed_outputs
    rows = [
        (rng.choice([201, 203, 301, 303, 999]), rng.randrange(n_samples), output)
        for output in outputs
    ]
    rows += [
        (model_id + 1, sample_id, output)
        for model_id, sample_id, output in rows
        if model_id in (201, 301)
    ]
    return _build_prediction_log(rng, rows, id_column, "probabilities")


def _build_prediction_log(rng, rows, id_column, output_column):
    return [
        {
            "prediction_id": prediction_id,
            "model_id": model_id,
            id_column: sample_id,
            "scored_at": _random_timestamp(rng),
            output_column: value,
        }
        for prediction_id, (model_id, sample_id, value) in enumerate(rows)
    ]


def _generate_epoch_log(rng):
    loss_curves = [
        [1.0, 0.8] + [0.9] * 12,
        [None] * 10,
        [1 - 0.00004 * step for step in range(30)],
        [1.0] * 9 + [0.1],
        [0.5],
    ]
    loss_curves += [
        [
            rng.choice([*NULL_OR_NON_FINITE, 0.5, *(rng.random() for _ in range(4))])
            for _ in range(30)
        ]
        for _ in range(8)
    ]
    entries = [
        (run_id, epoch, loss)
        for run_id, losses in enumerate(loss_curves)
        for epoch, loss in enumerate(losses, start=1)
    ]
    entries = [entry for entry in entries if entry[0] < 5 or rng.random() < 0.9]
    entries += [
        (6, rng.randrange(1, 20), rng.choice([None, rng.random()])) for _ in range(140)
    ]
    metric_values = [*NULL_OR_NON_FINITE, 0.25, 0.5, 0.75]
    return [
        {
            "entry_id": entry_id,
            "run_id": run_id,
            "model_id": 201 + run_id % 3,
            "epoch": epoch,
            "logged_at": _random_timestamp(rng),
        }
        | {"val_loss": loss}
        | {
            name: rng.choice(metric_values)
            for name in ("loss", "accuracy", "val_accuracy")
        }
        for entry_id, (run_id, epoch, loss) in enumerate(entries)
    ]
