"""Which records belong together: subscriptions and deals, namespaces and accounts, records of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.graph import linked_groups
from meridian.operators.matching import match_nearest
from meridian.plans.namespaces import latest_namespaces, namespace_paths
from meridian.plans.people import email_domains
from meridian.session import run_folder, use_utc
from meridian.sources.tables import Tables

#: Days between the close of a deal and the start of the subscription version that it sold.
DEAL_DAYS = 90
OWNER_ACCESS = 50
ROLES = ("user", "owner", "creator")  # from weakest to strongest


# ---------------------------------------------------------------------------
# Subscriptions and deals
# ---------------------------------------------------------------------------

def subscription_versions(charges: DataFrame) -> DataFrame:
    """Account, term, start and ARR of each subscription version, with the change in ARR from the one before."""
    versions = charges.filter("charge_type = 'Recurring' AND subscription_status <> 'Draft'").groupBy("subscription_id", "subscription_version").agg(
        F.min("subscription_name").alias("subscription_name"), F.min("account_id").alias("account_id"),
        F.min("term_start_date").alias("term_start_date"), F.max("term_end_date").alias("term_end_date"),
        F.min("effective_start_date").alias("started_on"), F.coalesce(12 * F.sum("mrr"), F.lit(0)).cast("decimal(18,2)").alias("arr"),
    )
    by_version = Window.partitionBy("subscription_id").orderBy("subscription_version")
    years = F.round(F.months_between("term_end_date", "term_start_date") / 12, 2)
    return versions.withColumns(
        {
            "arr_change": (F.col("arr") - F.coalesce(F.lag("arr").over(by_version), F.lit(0))).cast("decimal(18,2)"),
            "contract_value": (F.col("arr") * years).cast("decimal(18,2)"),
        }
    )


def won_deals(snapshots: DataFrame) -> DataFrame:
    """Account, close date and values of the deals that were won, as last seen."""
    last = F.max_by(F.struct("account_id", "stage_name", "close_date", "net_arr", "amount"), F.struct("snapshot_date", "net_arr"))
    deals = snapshots.groupBy("opportunity_id").agg(last.alias("deal")).select("opportunity_id", "deal.*")
    return deals.filter("stage_name = 'Closed Won'")


def link_versions(versions: DataFrame, deals: DataFrame, within_days: int = DEAL_DAYS) -> DataFrame:
    """The deal behind each subscription version, with the evidence for it.

    Evidence is tried in this order, and a deal or version that has found its partner is out of the next:

    1. ``contract value``: the deal's amount equals the value of the version's whole term;
    2. ``ARR change``: the deal's net ARR equals what the version added;
    3. ``close date``: no values agree, but the deal closed nearest to the version's start.

    All need the same account and a close date within ``within_days`` of the start, and each deal goes to one
    version only (see :func:`match_nearest`). A version without a deal of its own takes that of the last
    version before it in the same term (``earlier version``), else of the next one after it in that term
    (``later version``). The rest has no deal.
    """
    start = F.struct("subscription_id", "subscription_version").cast("string").alias("id")
    left = versions.select(start, F.col("started_on").alias("on"), "account_id", "contract_value", "arr_change", "subscription_id", "subscription_version")
    right = deals.select(
        F.col("opportunity_id").alias("id"), F.col("close_date").alias("on"), "account_id",
        F.col("amount").alias("contract_value"), F.col("net_arr").alias("arr_change"),
    )
    found = None
    for evidence, value in (("contract value", ["contract_value"]), ("ARR change", ["arr_change"]), ("close date", [])):
        free = [side if found is None else side.join(found.select(F.col(name).alias("id")), "id", "left_anti") for side, name in ((left, "left_id"), (right, "right_id"))]
        pairs = match_nearest(*free, ["account_id", *value], within_days).withColumn("evidence", F.lit(evidence))
        found = pairs if found is None else found.unionByName(pairs)
    own = F.struct(F.col("right_id").alias("opportunity_id"), "evidence", "days", F.col("subscription_version").alias("from_version"))
    direct = left.join(found, F.col("id") == F.col("left_id")).select("subscription_id", "subscription_version", own.alias("own"))
    term = Window.partitionBy("subscription_id", "term_start_date", "term_end_date")
    earlier = F.last("own", ignorenulls=True).over(term.orderBy("subscription_version").rowsBetween(Window.unboundedPreceding, -1))
    later = F.last("own", ignorenulls=True).over(term.orderBy(F.desc("subscription_version")).rowsBetween(Window.unboundedPreceding, -1))
    linked = versions.join(direct, ["subscription_id", "subscription_version"], "left").withColumns({"earlier": earlier, "later": later})
    deal = F.coalesce("own", "earlier", "later")
    carried = F.when(F.col("own").isNotNull(), F.col("own.evidence")).when(F.col("earlier").isNotNull(), "earlier version").when(F.col("later").isNotNull(), "later version")
    return linked.select(
        "subscription_id", "subscription_version", "subscription_name", "account_id", deal["opportunity_id"].alias("opportunity_id"),
        carried.alias("evidence"), deal["from_version"].alias("from_version"), F.col("own.days").alias("days_apart"),
    )


# ---------------------------------------------------------------------------
# Namespaces and accounts
# ---------------------------------------------------------------------------

def user_accounts(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """The billing account of each user: ``user_id``, ``account_id``.

    It is that of a sales contact with the user's e-mail address (the last updated one), else the one that
    most sales contacts of the user's mail domain belong to. Personal domains and noreply addresses say nothing.
    """
    known = contacts.join(email_domains(contacts), "record_id").filter("email_domain_type <> 'Missing' AND NOT is_junk")
    known = known.withColumn("address", F.lower(F.trim("email"))).withColumn("domain", F.when(F.col("email_domain_type").startswith("Business"), F.col("email_domain")))
    sales = known.filter("account_id IS NOT NULL")
    by_address = sales.groupBy("address").agg(F.max_by("account_id", F.struct("updated_at", -F.col("account_id"))).alias("own_account"))
    by_domain = sales.filter("domain IS NOT NULL").groupBy("domain", "account_id").count()
    by_domain = by_domain.groupBy("domain").agg(F.max_by("account_id", F.struct("count", -F.col("account_id"))).alias("domain_account"))
    people = users.select("user_id", F.col("contact_record_id").alias("record_id")).join(known.select("record_id", "address", "domain"), "record_id")
    found = people.join(by_address, "address", "left").join(by_domain, "domain", "left")
    return found.select("user_id", F.coalesce("own_account", "domain_account").alias("account_id")).filter("account_id IS NOT NULL")


def namespace_people(members: DataFrame, extracts: DataFrame) -> DataFrame:
    """Each user's strongest role in each top-level namespace: creator, owner or user.

    The creator owns the top-level namespace; owners have owner access to it or a namespace below it.
    Bots and pending requests don't count.
    """
    tops = namespace_paths(extracts).select("namespace_id", F.col("ultimate_parent_id").alias("top_namespace_id"))
    joined = members.filter("user_id IS NOT NULL AND requested_at IS NULL AND NOT is_bot").join(tops, "namespace_id")
    creators = latest_namespaces(extracts).select("namespace_id", F.col("owner_id").alias("user_id")).join(tops.filter("namespace_id = top_namespace_id"), "namespace_id")
    roles = joined.select("top_namespace_id", "user_id", F.when(F.col("access_level") == OWNER_ACCESS, 2).otherwise(1).alias("rank")).unionByName(
        creators.select("top_namespace_id", "user_id", F.lit(3).alias("rank"))
    )
    strongest = roles.groupBy("top_namespace_id", "user_id").agg(F.max("rank").alias("rank"))
    return strongest.select("top_namespace_id", "user_id", F.element_at(F.array(*map(F.lit, ROLES)), F.col("rank")).alias("role"))


def score_accounts(people: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each top-level namespace the account that its people point to best, with the score from 0 to 100.

    ``people`` has ``top_namespace_id``, ``user_id`` and ``role``, ``accounts`` the account of each user known.
    The score is the mean of two shares: of all users, those of the account; and of the users in each role,
    those of the account, with the three roles weighing the same. Ties go to the smaller account id.
    """
    per_role = [F.count_if(F.col("role") == role).alias(role) for role in ROLES]
    everyone = people.groupBy("top_namespace_id").agg(F.count("*").alias("all_users"), *[c.alias(f"all_{r}") for c, r in zip(per_role, ROLES, strict=True)])
    theirs = people.join(accounts, "user_id").groupBy("top_namespace_id", "account_id").agg(F.count("*").alias("account_users"), *per_role)
    share = F.col("account_users") / F.col("all_users")
    roles = sum((F.coalesce(F.try_divide(F.col(r), F.col(f"all_{r}")), F.lit(0.0)) for r in ROLES), F.lit(0.0)) / len(ROLES)
    scored = theirs.join(everyone, "top_namespace_id").withColumn("score", F.round(100 * (share + roles) / 2, 6))
    best = F.max_by(F.struct("account_id", "score", "account_users", "all_users"), F.struct("score", -F.col("account_id")))
    return scored.groupBy("top_namespace_id").agg(best.alias("best"), F.count("*").cast("long").alias("candidates")).select("top_namespace_id", "best.*", "candidates")


# ---------------------------------------------------------------------------
# Records of one person
# ---------------------------------------------------------------------------

def identities(contacts: DataFrame, users: DataFrame, members: DataFrame) -> DataFrame:
    """One row per contact and product user with the person it belongs to.

    Contacts belong together if they share an e-mail address, or address, first and last name, directly or
    through others. A user belongs to the contact that the user record names. A person with several e-mail
    addresses or several users is marked as a conflict.
    """
    email = F.lower(F.trim("email"))
    address = F.when((email != "") & ~email.startswith("noreply@"), email)
    named = F.array("ip_address", F.lower("first_name"), F.lower("last_name"))
    same_place = F.when(~F.exists(named, lambda x: x.isNull()), F.to_json(named))
    people = contacts.select("record_id", address.alias("email"), same_place.alias("place"))
    keys = F.array(F.concat(F.lit("email "), "email"), F.concat(F.lit("place "), "place"))
    groups = linked_groups(people.select("record_id", F.explode(keys).alias("key")), "record_id", "key")
    known = people.join(groups, "record_id", "left").select("record_id", "email", F.coalesce("group", "record_id").alias("first_contact"))
    ids = users.select("user_id", "contact_record_id").unionByName(members.select("user_id", F.lit(None).cast("long").alias("contact_record_id")))
    ids = ids.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.max("contact_record_id").alias("contact_record_id"))
    of_contact = known.select(F.col("record_id").alias("contact_record_id"), "first_contact")
    product = ids.join(of_contact, "contact_record_id", "left").select(
        F.lit("user").alias("record_type"), F.col("user_id").alias("record_id"), F.lit(None).cast("string").alias("email"), "first_contact"
    )
    records = known.select(F.lit("contact").alias("record_type"), "record_id", "email", "first_contact").unionByName(product)
    name = F.coalesce(F.concat(F.lit("contact-"), "first_contact"), F.concat(F.lit("user-"), "record_id"))
    records = records.withColumn("identity_id", name)
    counts = records.groupBy("identity_id").agg(
        F.count("*").alias("records"), F.count_distinct("email").alias("emails"), F.count_if(F.col("record_type") == "user").alias("users")
    )
    joined = records.join(counts, "identity_id").withColumn("is_conflict", (F.col("emails") > 1) | (F.col("users") > 1))
    return joined.select("record_type", "record_id", "identity_id", "records", "emails", "users", "is_conflict")


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------

def link_subscriptions_to_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription version with the deal that sold it and the evidence for it."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return link_versions(subscription_versions(t.charges), won_deals(t.deal_snapshots))


def match_namespaces_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing account that best matches each top-level namespace, by the contact records of its people."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return score_accounts(namespace_people(t.members, t.namespace_extracts), user_accounts(t.users, t.contacts))


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity per person over contacts and product users; conflicting ones also go to a table for review."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    found = identities(t.contacts, t.users, t.members)
    found.filter("is_conflict").write.parquet(run_folder(spark, "identity_conflicts"))
    return found
