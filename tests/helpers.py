"""Test helpers for running DuckDB SQL, comparing tables and repartitioning input files."""

import shutil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

from tests.awkward_tables import MODEL_TABLES


def run_sql(data_dir, sql):
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [_type_name(dtype) for dtype in actual.schema.types] == [
        _type_name(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys),
        expected.sort_by(sort_keys),
        strict=True,
    ):
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            tolerance = 1e-9 if actual_col.type == pa.float64() else 1e-6
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def reshuffled(data_dir, output_dir, *table_names):
    """Copy the named tables with their rows shuffled and split into three files, along with the saved models."""
    for name in table_names:
        for part_index, rows in enumerate(shuffle_and_split_table(data_dir, name, 3)):
            append_table_file(output_dir, name, part_index, rows)
    copy_tables(data_dir, output_dir, *MODEL_TABLES)
    return str(output_dir)


def shuffle_and_split_table(data_dir, table_name, n_parts):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(3).permutation(len(table)), n_parts
        )
    ]


def append_table_file(output_dir, table_name, part_index, rows):
    """Add one part file to a table stored as a Parquet directory."""
    (output_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, output_dir / f"{table_name}.parquet" / f"piece-{part_index}.parquet"
    )


def copy_tables(data_dir, output_dir, *table_names):
    output_dir.mkdir(exist_ok=True)
    for name in table_names:
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")


def to_pandas(df, *sort_columns):
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def pairwise_roc_auc(labels, scores):
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def fail_first_attempt(task_fn):
    """Wrap a task's generator so that the first attempt on partition 0 fails after yielding its output."""

    def wrapper(*args):
        yield from task_fn(*args)
        task_context = TaskContext.get()
        if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
            raise OSError("executor lost")

    return wrapper


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _type_name(dtype):
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
