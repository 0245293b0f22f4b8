"""Declared schemas of the warehouse's raw tables and a typed reader.

Every job reads its inputs with a declared schema so a drifting file fails
loudly (or is conformed by the loaders in :mod:`meridian.sources.loaders`)
instead of silently changing types downstream. Parquet scans keep column
pruning and filter push-down: jobs select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, I, B, D, TS, DBL = (
    T.LongType(),
    T.StringType(),
    T.IntegerType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampType(),
    T.DoubleType(),
)
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _struct(
        ("account_id", L), ("account_number", S), ("crm_account_id", S), ("account_name", S),
        ("parent_account_id", L), ("merged_to_account_id", L), ("is_deleted", B),
        ("sales_segment", S), ("billing_country", S), ("currency", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "charges": _struct(
        ("charge_id", L), ("charge_number", S), ("subscription_id", L), ("subscription_name", S),
        ("subscription_version", I), ("subscription_status", S), ("account_id", L),
        ("product_name", S), ("rate_plan_name", S), ("charge_type", S), ("tier_rank", I),
        ("effective_start_date", D), ("effective_end_date", D), ("mrr", MONEY), ("quantity", L),
        ("term_start_date", D), ("term_end_date", D), ("renewal_subscription_names", S),
        ("updated_at", TS),
    ),
    "namespace_extracts": _struct(
        ("namespace_id", L), ("parent_id", L), ("owner_id", L), ("namespace_name", S),
        ("namespace_path", S), ("namespace_type", S), ("plan_name", S), ("visibility_level", I),
        ("shared_runners_minutes_limit", L), ("created_at", TS), ("updated_at", TS),
        ("uploaded_at", TS),
    ),
    "members": _struct(
        ("member_id", L), ("namespace_id", L), ("user_id", L), ("shared_group_id", L),
        ("access_level", I), ("user_state", S), ("is_bot", B), ("created_at", TS),
        ("expires_at", TS), ("requested_at", TS),
    ),
    "raw_events": _struct(
        ("event_id", S), ("app_id", S), ("platform", S), ("collector_tstamp", TS),
        ("derived_tstamp", TS), ("dvce_created_tstamp", S), ("event", S), ("se_category", S),
        ("se_action", S), ("se_label", S), ("se_value", DBL), ("domain_userid", S),
        ("domain_sessionid", S), ("domain_sessionidx", I), ("page_url", S),
        ("user_ipaddress", S), ("useragent", S), ("geo_country", S), ("contexts", S),
        ("unstruct_event", S), ("v_tracker", S),
    ),
    "pings": _struct(
        ("ping_id", L), ("instance_id", S), ("host_id", L), ("subscription_name", S),
        ("edition", S), ("version", S), ("recorded_at", TS), ("uploaded_at", TS),
        ("active_user_count", L), ("license_user_count", L), ("stats_payload", S),
    ),
    "deal_snapshots": _struct(
        ("opportunity_id", S), ("snapshot_date", D), ("account_id", L), ("owner_id", L),
        ("stage_name", S), ("created_date", D), ("close_date", D), ("net_arr", MONEY),
        ("amount", MONEY), ("order_type", S), ("sales_segment", S), ("deal_path", S),
        ("forecast_category", S), ("loss_reason", S),
    ),
    "touchpoints": _struct(
        ("touchpoint_id", L), ("record_id", L), ("opportunity_id", S), ("touchpoint_ts", TS),
        ("touchpoint_type", S), ("channel", S), ("campaign_name", S), ("form_url", S),
        ("first_weight", DBL), ("u_weight", DBL), ("w_weight", DBL), ("full_weight", DBL),
        ("custom_weight", DBL),
    ),
    "contacts": _struct(
        ("record_id", L), ("source", S), ("source_record_id", S), ("email", S),
        ("first_name", S), ("last_name", S), ("job_title", S), ("country", S),
        ("ip_address", S), ("account_id", L), ("is_opted_in", B), ("updated_at", TS),
    ),
    "staff_history": _struct(
        ("record_id", L), ("employee_id", L), ("effective_date", D), ("hire_date", D),
        ("termination_date", D), ("employment_status", S), ("manager_id", L),
        ("department", S), ("division", S), ("job_title", S), ("job_grade", I),
        ("country", S), ("pay_amount", MONEY), ("pay_currency", S), ("change_reason", S),
        ("uploaded_at", TS),
    ),
    "tickets": _struct(
        ("ticket_id", L), ("organization_id", L), ("requester_id", L), ("created_at", TS),
        ("priority", S), ("status", S), ("ticket_form", S), ("first_reply_minutes", I),
        ("solved_at", TS), ("tags", T.ArrayType(S)),
        ("audits", T.ArrayType(_struct(
            ("audit_at", TS), ("field", S), ("old_value", S), ("new_value", S)))),
        ("satisfaction_rating", S), ("nps_score", I),
    ),
    "ledger_lines": _struct(
        ("line_id", L), ("transaction_id", L), ("transaction_type", S), ("transaction_date", D),
        ("posting_period", D), ("due_date", D), ("account_number", I), ("account_name", S),
        ("account_type", S), ("subsidiary_id", I), ("department", S), ("entity_id", L),
        ("amount", MONEY), ("currency", S), ("exchange_rate", RATE), ("memo", S),
        ("is_reversal", B),
    ),
    "users": _struct(
        ("user_id", L), ("user_name", S), ("user_state", S), ("contact_record_id", L), ("created_at", TS),
    ),
    "ci_pipelines": _struct(
        ("pipeline_id", L), ("project_id", L), ("namespace_id", L), ("user_id", L), ("source", S), ("status", S),
        ("failure_reason", S), ("created_at", TS), ("finished_at", TS),
        ("jobs", T.ArrayType(_struct(
            ("job_id", L), ("runner_id", L), ("runner_type", I), ("stage_name", S), ("job_name", S),
            ("status", S), ("created_at", TS), ("started_at", TS), ("finished_at", TS)))),
    ),
    "work_items": _struct(
        ("work_item_id", L), ("item_type", S), ("project_id", L), ("namespace_id", L), ("author_id", L),
        ("title", S), ("description", S), ("state", S), ("labels", T.ArrayType(S)), ("weight", I),
        ("created_at", TS), ("merged_at", TS), ("closed_at", TS),
        ("notes", T.ArrayType(_struct(
            ("note_id", L), ("author_id", L), ("note", S), ("is_system", B), ("created_at", TS)))),
        ("request_links", T.ArrayType(_struct(
            ("link_id", L), ("link_type", S), ("opportunity_id", S), ("account_id", L), ("ticket_id", L),
            ("request_priority", I), ("updated_at", TS)))),
    ),
    "account_changes": _struct(
        ("change_id", L), ("account_id", L), ("operation", S), ("account_name", S), ("sales_segment", S),
        ("billing_country", S), ("changed_at", TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).charges`` reads charges with its schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
