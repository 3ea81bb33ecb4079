"""Table I/O for the import's lookups and targets.

Tables are Parquet folders. Every read uses an explicit schema; writers never
overwrite a path that is being read: a job writes the next version of a table
into a fresh folder and readers move to it only once all writes succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from billweave.sources.extract import EXTRACT_LINES_SCHEMA
from billweave.sources.layout import RAW_LAYOUT_SCHEMA


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(19,4)": T.DecimalType(19, 4),
}


def _schema(columns: str) -> T.StructType:
    """Schema from ``"name type, name type"`` using the few column types of these tables."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "record_layout": RAW_LAYOUT_SCHEMA,
    "edi_client": _schema("id int, source_code string, client_name string"),
    "import_batch": _schema(
        "id int, client_id int, employer_id int, status int, document_reference string"
    ),
    "claim": _schema(
        "id bigint, claim_number string, source_code string, employer_id int, client_id int"
    ),
    "provider_registry": _schema(
        "id bigint, tax_id string, name string, last_name string, first_name string, "
        "address1 string, address2 string, city string, state string, zip string, "
        "suffix string, is_new int"
    ),
    "provider": _schema(
        "id bigint, license_no string, practice_name string, billing_address1 string, "
        "billing_city string, billing_state string, billing_zip string, contact_address1 string, "
        "contact_city string, contact_state string, contact_zip string, tax_id string, "
        "status int, same_as_contact int"
    ),
    "bill": _schema(
        "id bigint, batch_id int, account_number string, claim_id bigint, "
        "client_received_date date, inserted_by string, date_inserted date, "
        "total_charges decimal(19,4), total_allowed decimal(19,4), service_from date, "
        "service_to date, provider_id bigint, provider string, control_number string, "
        "source_claim_number string, source_provider_name string, source_practice_name string, "
        "source_provider_address string, source_provider_city string, source_provider_state string, "
        "source_provider_zip string, source_provider_tax_id string, check_number string, "
        "check_date date, check_amount decimal(19,4), attachment_info string, is_duplicate int, "
        "reviewed_state string, patient_account string"
    ),
    "bill_line": _schema(
        "id bigint, control_number string, bill_id bigint, line_no int, date_of_service date, "
        "billed_code string, cpt_code string, modifier1 string, modifier2 string, "
        "units decimal(19,4), charges decimal(19,4), final_allowance decimal(19,4), "
        "place_of_service string, cpt_description string, additional_note string, eob string, "
        "allowed decimal(19,4), fee_schedule decimal(19,4), icd9_1 string, rx_days_supply int, "
        "ppo_discount decimal(19,4)"
    ),
    "bill_note": _schema(
        "id bigint, date timestamp_ntz, bill_id bigint, is_locked int, notes string, uuid string"
    ),
    "bill_ext": _schema("bill_id bigint"),
    "archived_headers": _schema(
        "id bigint, archived_at timestamp_ntz, bill_number string, claim_number string, "
        "provider_tax_id string, provider_last_name string, provider_first_name string, "
        "provider_license_no string, ppo_id string, date_paid date"
    ),
    "payer_statement": _schema("id bigint, bill_id bigint, allowed decimal(19,4)"),
}


def table_path(root: str, name: str) -> str:
    """Folder or file of table ``name`` under ``root``.

    A data folder may hold each table as ``<name>.parquet``; job output folders
    hold ``<name>/``. Both are accepted by the Parquet reader.
    """
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Scan table ``name`` from ``root`` (or an explicit ``path``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path or table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema  # resolves the file listing only
        return True
    except AnalysisException:
        return False


def materialize(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (which must not exist) and return a scan of it.

    This is how staging tables are rebuilt: a fresh folder per run, so a path
    being read is never overwritten.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if not partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def conform(rows: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Shape ``rows`` to ``schema``: columns in order, cast, omitted ones set to a default or NULL."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            c = F.col(field.name)
        elif field.name in defaults:
            c = F.lit(defaults[field.name])
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return rows.select(*cols)
