"""Load steps shared by all warehouse designs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.layers.gold import (
    filter_terms_with_average,
    filter_terms_without_average,
)
from gradeledger.operators.merging import UNCHANGED, distinct_new_rows
from gradeledger.session import run_concurrently
from gradeledger.sources.inputs import Inputs, fingerprint
from gradeledger.sources.scratch import discarding_intermediates
from gradeledger.sources.tables import (
    ERROR_LOGS,
    LOAD_AUDIT,
    REJECTED_GRADES,
    SESSION_LOGS,
    Table,
)
from gradeledger.sources.warehouse import Load, KeySelection, Warehouse

_LOG_TABLES = (SESSION_LOGS, ERROR_LOGS)


def open_warehouse(inputs: Inputs, *tables: Table) -> Warehouse:
    """Open the warehouse and initialize any missing `tables` from the inputs. Log tables with no input start empty."""
    warehouse = Warehouse(inputs.spark, inputs.warehouse_dir)

    def init_table(load: Load, table: Table) -> None:
        if table not in _LOG_TABLES or inputs.path_of(table):
            df = inputs.read(table)
            load.replace(table, df, scanned_rows=df.count())

    with warehouse.begin() as load:
        run_concurrently(
            inputs.spark,
            *(
                partial(init_table, load, table)
                for table in tables
                if not load.last_written(table)
            ),
        )
    return warehouse


def compute_load_id(load_type: str, input_dfs: Sequence[DataFrame]) -> str:
    """Return a deterministic load id built from the load type and a fingerprint of the input data."""
    return f"{load_type}-{fingerprint(*input_dfs)}"


def load_once(
    warehouse: Warehouse,
    load_type: str,
    input_dfs: Sequence[DataFrame],
    load_fn: Callable[[Load], object],
) -> None:
    """Run and publish a load idempotently: skip it if the same input was already loaded, and resume if interrupted."""
    load_id = compute_load_id(load_type, input_dfs)
    if not warehouse.has_published(load_id):
        with discarding_intermediates(warehouse.spark), warehouse.begin(
            load_id
        ) as load:
            load_fn(load)


def record_load(load: Load, job_name: str, loaded: DataFrame) -> None:
    """Append one row for this load to the audit table."""
    audit_cols = {
        "load_id": F.lit(load.load_id),
        "job": F.lit(job_name),
        "logged_at": F.current_timestamp(),
    }
    load.append(
        LOAD_AUDIT,
        loaded.agg(F.count("*").alias("rows_loaded")).withColumns(audit_cols),
    )


def append_new_rows(load: Load, table: Table, df: DataFrame) -> DataFrame:
    """Append and return the distinct rows not already in `table`, which must have a `session_id` column."""
    df = table.conform(df)
    existing = load.before.beside(table, df).join(
        df.select("session_id").distinct(), "session_id", "semi"
    )
    return load.append(table, distinct_new_rows(existing, df))


def quarantine_grades(load: Load, rejected: DataFrame) -> None:
    """Append rejected staged rows and their rejection reasons to the quarantine table, skipping duplicates."""
    append_new_rows(load, REJECTED_GRADES, rejected)


def upsert_changes(load: Load, table: Table, changes: DataFrame) -> DataFrame:
    """Upsert the result of a merge rule, including each row's `action`."""
    return load.upsert(table.extended(action="string"), changes)


def read_with_action(
    warehouse: Warehouse, table: Table, since_version: int
) -> DataFrame:
    """Read a table with the merge `action` applied to each row after `since_version`."""
    df = warehouse.read_since(table.extended(action="string"), since_version)
    return df.selectExpr(*table.columns, f"if(is_new, action, '{UNCHANGED}') AS action")


def write_terms(
    load: Load,
    table: Table,
    quarantine_table: Table,
    terms: DataFrame,
    selection: KeySelection | None = None,
) -> None:
    """Overwrite a term results table with materialized `terms`, quarantining those without an average."""
    run_concurrently(
        load.spark,
        lambda: load.replace(table, filter_terms_with_average(terms), selection),
        lambda: load.replace(
            quarantine_table, filter_terms_without_average(terms), selection
        ),
    )
