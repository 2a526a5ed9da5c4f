"""Jobs over prospective-client form submissions and their field edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.text import js_trim
from opsframe.operators.dedup import collapse_resends
from opsframe.operators.linking import connected_components, with_group_size
from opsframe.operators.rules import (
    EMAIL_PATTERN,
    FORM_ORDER,
    PHONE_PATTERN,
    application_rules,
    check_accepted,
    check_any_selected,
    check_integer_range,
    check_min_length,
    check_not_before,
    check_number_range,
    check_one_of,
    check_pattern,
    check_required,
)
from opsframe.functions.time import utc_date
from opsframe.operators.validate import (
    failure_summary,
    first_invalid_field,
    latest_field_state,
    route_records,
    validate_table,
    violations,
)
from opsframe.session import checkpoint_root, work_path
from opsframe.sources.tables import read_table


def applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applications")


def _single_rule(df: DataFrame, rule) -> DataFrame:
    return df.select("application_id", rule.code(F.col(rule.field)).alias("code"))


def rule_required_check(spark: SparkSession, root: str) -> DataFrame:
    """Blank gate alone: required jobTitle, optional website."""
    df = applications(spark, root)
    return df.select(
        "application_id",
        check_required("jobTitle").code(F.col("jobTitle")).alias("job_title_code"),
        check_required("website", required=False).code(F.col("website")).alias("website_code"),
    )


def rule_pattern_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_pattern("email", EMAIL_PATTERN))


def rule_min_length_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_min_length("mainPain", 20))


def rule_one_of_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_one_of("country", ("US", "ES", "BOTH")))


def rule_integer_range_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_integer_range("warehouseCount", 1, 50))


def rule_number_range_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_number_range("returnsRate", 0, 100))


def rule_not_before_check(spark: SparkSession, root: str) -> DataFrame:
    rule = check_not_before("goLiveDate", utc_date(F.col("submitted_at")))
    return _single_rule(applications(spark, root), rule)


def rule_accepted_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_accepted("privacyAccepted"))


def rule_any_selected_check(spark: SparkSession, root: str) -> DataFrame:
    return _single_rule(applications(spark, root), check_any_selected("services"))


def validate_applications(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per submission: number of failing fields and validity."""
    checked = validate_table(applications(spark, root), application_rules())
    return checked.select("application_id", "n_errors", "is_valid")


def application_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per failing field of every submission."""
    return violations(applications(spark, root), application_rules()) \
        .select("application_id", "field", "code")


def rejection_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    """How often each field fails, per error code, over all submissions."""
    return failure_summary(applications(spark, root), application_rules())


def first_invalid_field_of_applications(spark: SparkSession, root: str) -> DataFrame:
    """The field a form would focus first for each submission."""
    return first_invalid_field(applications(spark, root), application_rules())


def split_valid_applications(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted submissions and a quarantine of rejected ones with errors.

    Both outputs are replaced on every run.  Returns every submission once
    with its outcome and failing fields, read back from the stored tables.
    """
    out_dir = out_dir or work_path(spark, "applications", "split", source=root)
    routed = route_records(applications(spark, root), application_rules())
    accepted_path, rejected_path = f"{out_dir}/accepted", f"{out_dir}/rejected"
    routed.filter(F.col("outcome") == "accepted").drop("outcome", "errors") \
        .write.mode("overwrite").parquet(accepted_path)
    routed.filter(F.col("outcome") == "rejected").drop("outcome") \
        .write.mode("overwrite").parquet(rejected_path)
    accepted = spark.read.parquet(accepted_path).select(
        "*", F.lit("accepted").alias("outcome"), F.array().cast("array<string>").alias("errors"))
    rejected = spark.read.parquet(rejected_path).select(
        *[c for c in spark.read.parquet(rejected_path).columns if c != "errors"],
        F.lit("rejected").alias("outcome"), "errors")
    return accepted.unionByName(rejected)


SUBMISSION_WINDOW_SECONDS = 600


def collapse_resubmissions(df: DataFrame, window_seconds: int = SUBMISSION_WINDOW_SECONDS) -> DataFrame:
    """Keep the earliest of identical submissions sent within ten minutes.

    All fifteen form fields must be equal (NULL equal to NULL, lists in
    order); text is compared exactly.  Ties in time go to the smaller id.
    """
    return collapse_resends(df, FORM_ORDER, "submitted_at", "application_id", window_seconds)


def application_intake_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily intake: collapse resubmissions, validate, store leads and quarantine.

    Accepted leads and rejected rows (with their error list) are written to
    two tables that are replaced on every run.  Returns the stored verdicts.
    """
    out_dir = out_dir or work_path(spark, "applications", "intake", source=root)
    kept = collapse_resubmissions(applications(spark, root))
    checked = validate_table(kept, application_rules())
    # Stored once in the shared checkpoint folder, so the two writes below do
    # not each repeat the resubmission fold and the rule checks.
    checkpoint_root(spark)
    checked = checked.withColumn("error_fields", F.transform("errors", lambda e: e["field"])).checkpoint()
    leads_path, quarantine_path = f"{out_dir}/leads", f"{out_dir}/quarantine"
    checked.filter("is_valid").drop("errors", "error_fields").write.mode("overwrite").parquet(leads_path)
    checked.filter("NOT is_valid").drop("errors").write.mode("overwrite").parquet(quarantine_path)
    cols = ["application_id", "duplicates", "is_valid", "n_errors"]
    return spark.read.parquet(leads_path).select(*cols).unionByName(
        spark.read.parquet(quarantine_path).select(*cols))


def link_duplicate_applications(spark: SparkSession, root: str) -> DataFrame:
    """Group submissions of one prospect through shared emails or phones.

    Emails are trimmed and lower-cased, phones reduced to digits and a
    leading ``+``; only values that pass their form rule link, and phones
    need at least seven digits.  Groups are connected components labelled
    by their smallest id.
    """
    df = applications(spark, root).select("application_id", "email", "phone")
    email_ok = check_pattern("email", EMAIL_PATTERN).code(F.col("email")).isNull()
    phone_ok = check_pattern("phone", PHONE_PATTERN).code(F.col("phone")).isNull()
    phone_t = js_trim(F.col("phone"))
    digits = F.regexp_replace(phone_t, "[^0-9]", "")
    phone_norm = F.concat(F.when(phone_t.startswith("+"), F.lit("+")).otherwise(F.lit("")), digits)
    keys = df.select(
        "application_id",
        F.when(F.col("email").isNotNull() & email_ok,
               F.concat(F.lit("e:"), F.lower(js_trim(F.col("email"))))).alias("ek"),
        F.when(F.col("phone").isNotNull() & phone_ok & (F.length(digits) >= 7),
               F.concat(F.lit("p:"), phone_norm)).alias("pk"),
    )
    edges = keys.select("application_id", F.explode(F.array("ek", "pk")).alias("key")) \
        .filter(F.col("key").isNotNull())
    groups = connected_components(edges, df, node_col="application_id", key_col="key")
    return with_group_size(groups, "application_id")


def revalidate_field_edits(spark: SparkSession, root: str) -> DataFrame:
    """Current error state of each edited field; the latest edit wins."""
    return latest_field_state(read_table(spark, root, "field_edits"))
