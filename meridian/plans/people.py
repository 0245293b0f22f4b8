"""People data: pseudonymisation, masking, erasure, golden records, email
domains, row checksums and CRM id resolution.

Privacy transforms are column projections (no shuffle); erasure is an
anti-join against the request list, which is hashed once and joined by
hash, so its size never has to fit one machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.crm import id18, is_valid_id, object_type
from meridian.session import run_folder, use_utc
from meridian.sources.tables import Tables
from meridian.sources.versioned import VersionedTable

DEFAULT_SALTS = {"email": "salt-e", "first_name": "salt-n", "last_name": "salt-n", "ip_address": "salt-i"}
PERSONAL_EMAIL_DOMAINS = ("freemail.example", "webpost.example", "inbox.example.net")
SOURCE_PRIORITY = ("crm_contact", "crm_lead", "product_user", "event_list", "email_list")
GOLDEN_FIELDS = ("first_name", "last_name", "job_title", "country", "account_id", "is_opted_in")
MASKED_COLUMNS = ("email", "first_name", "last_name", "ip_address", "account_id", "updated_at")
ALLOWED_ROLES = ("restricted_reader",)
TEXT_MASK = "**********"


def salted_hash(col: str, salt: str) -> Column:
    """Lower-case hex SHA-256 of trim(lower(value || salt)); null stays null."""
    return F.sha2(F.trim(F.lower(F.concat(F.col(col), F.lit(salt)))), 256)


def pseudonymise(contacts: DataFrame, salts: Mapping[str, str] = DEFAULT_SALTS) -> tuple[DataFrame, DataFrame]:
    """(public rows with hashes, restricted rows with the original values)."""
    public = contacts.select(
        "record_id",
        "source",
        *[salted_hash(c, s).alias(f"{c}_hash") for c, s in salts.items()],
        "account_id",
        "is_opted_in",
        "updated_at",
    )
    restricted = contacts.select("record_id", *salts.keys())
    return public, restricted


def mask_value(field: T.StructField) -> Column:
    c = F.col(field.name)
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        masked = F.lit(TEXT_MASK)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        masked = F.lit(0).cast(dtype)
    else:
        masked = F.lit(None).cast(dtype)
    return F.when(c.isNotNull(), masked).cast(dtype).alias(field.name)


def mask(
    df: DataFrame,
    role: str,
    columns: Sequence[str] = MASKED_COLUMNS,
    allowed_roles: Iterable[str] = ALLOWED_ROLES,
) -> DataFrame:
    """Mask personal columns by type unless ``role`` is allowed; rows and columns are kept."""
    if role in set(allowed_roles):
        return df
    return df.select(*[mask_value(f) if f.name in columns else F.col(f.name) for f in df.schema.fields])


def email_hash(col: str = "email") -> Column:
    return F.sha2(F.lower(F.trim(F.col(col))), 256)


def erase(
    spark: SparkSession,
    contacts: VersionedTable,
    touchpoints: VersionedTable,
    hashes: DataFrame,
    dry_run: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Erase people whose email hash is in ``hashes`` (column ``email_hash``).

    Deletes their contact rows and the touchpoints of those contacts, publishes
    new versions and removes the versions that ``contacts`` and ``touchpoints``
    wrote before in this run. Versions of earlier runs belong to their owner:
    ``versions_to_delete`` names those that still hold erased rows.
    Returns (remaining contacts, report per table). A dry run changes nothing.
    """
    wanted = hashes.select(F.col("email_hash").alias("__h")).distinct()
    current = contacts.read()
    tagged = current.withColumn("__h", F.when(F.col("email").isNotNull(), email_hash()))
    matched = tagged.join(wanted, "__h", "left_semi").select("record_id")
    kept_contacts = tagged.join(wanted, "__h", "left_anti").drop("__h")
    tp = touchpoints.read()
    kept_touchpoints = tp.join(matched, "record_id", "left_anti")
    erased = {
        "contacts": (contacts, lambda old: old.filter(F.col("email").isNotNull()).join(wanted, email_hash() == F.col("__h"), "left_semi")),
        "touchpoints": (touchpoints, lambda old: old.join(matched, "record_id", "left_semi")),
    }
    removed = spark.createDataFrame(
        [
            (name, find(table.read()).count(), [v for v in table.versions_of_earlier_runs() if not find(table.read(v)).isEmpty()])
            for name, (table, find) in erased.items()
        ],
        "table_name string, rows_removed long, versions_to_delete array<string>",
    )
    if dry_run:
        return current, removed
    versions = [(table, table.write(kept)) for table, kept in ((contacts, kept_contacts), (touchpoints, kept_touchpoints))]
    for table, version in versions:
        table.publish(version)
    for table, _version in versions:
        table.drop_superseded_written_here()
    return contacts.read(), removed


def golden_records(contacts: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One record per lower(trim(email)); each field from the best source that has it."""
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), F.col("source"))
    rank = F.when(rank == 0, len(priority) + 1).otherwise(rank)
    base = contacts.filter(F.col("email").isNotNull()).withColumn("email_key", F.lower(F.trim("email")))
    order = F.struct(rank.alias("r"), (-F.unix_micros("updated_at")).alias("t"), (-F.col("record_id")).alias("i"))
    fields = [F.min_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in GOLDEN_FIELDS]
    return base.groupBy("email_key").agg(
        *fields,
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count("*").alias("records"),
    )


def email_domains(contacts: DataFrame, personal: Sequence[str] = PERSONAL_EMAIL_DOMAINS) -> DataFrame:
    email = F.col("email")
    missing = email.isNull() | (F.trim(email) == "") | ~email.contains("@")
    domain = F.lower(F.trim(F.substring_index(email, "@", -1)))
    local = F.lower(F.trim(F.substring_index(email, "@", 1)))
    kind = (
        F.when(missing, "Missing")
        .when(domain.isin(*personal), "Personal Email Domain")
        .otherwise("Business Email Domain")
    )
    return contacts.select(
        "record_id",
        F.when(~missing, domain).alias("email_domain"),
        kind.alias("email_domain_type"),
        F.when(missing, F.lit(False)).otherwise(local.startswith("noreply") | local.startswith("no-reply")).alias("is_junk"),
    )


def row_checksums(contacts: DataFrame, cols: Sequence[str] = ("email", "first_name", "last_name", "country")) -> DataFrame:
    text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return contacts.select("record_id", F.crc32(text.cast("binary")).alias("checksum"))


def crm_ids(touchpoints: DataFrame, accounts: DataFrame) -> DataFrame:
    ids = (
        touchpoints.select(F.col("opportunity_id").alias("raw_id"))
        .unionByName(accounts.select(F.col("crm_account_id").alias("raw_id")))
        .filter(F.col("raw_id").isNotNull())
        .distinct()
    )
    raw = F.col("raw_id")
    return ids.select("raw_id", id18(raw).alias("id18"), object_type(raw).alias("object_type"), is_valid_id(raw).alias("is_valid"))


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).contacts


def pseudonymise_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts with salted hashes of personal columns; the originals go to a restricted table."""
    public, restricted = pseudonymise(_contacts(spark, data_dir))
    restricted.write.mode("overwrite").parquet(run_folder(spark, "contacts_restricted"))
    return public


def mask_contacts(spark: SparkSession, data_dir: str, role: str = "analyst") -> DataFrame:
    """Contacts with personal columns masked by type for readers without an allowed role."""
    return mask(_contacts(spark, data_dir), role)


def golden_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per person, each field from the highest-priority source that has it."""
    return golden_records(_contacts(spark, data_dir))


def classify_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email domain of each contact classified as personal, business or missing, with junk flags."""
    return email_domains(_contacts(spark, data_dir))


def checksum_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsigned CRC-32 of each contact's key fields, for change detection."""
    return row_checksums(_contacts(spark, data_dir))


def resolve_crm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-character CRM ids extended to 18 characters and typed by prefix."""
    t = Tables(spark, data_dir)
    return crm_ids(t.touchpoints, t.accounts)
