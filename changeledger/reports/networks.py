"""Graph-based reports: management hierarchy, linked claims and duplicate suppliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.feeds import CLAIMS, EMPLOYEES, LINES, SUPPLIERS
from changeledger.functions.columns import alias_columns
from changeledger.functions.money import TOTAL_TYPE, coalesce_zero
from changeledger.functions.text import normalize_identifier
from changeledger.operators.components import find_connected_components
from changeledger.operators.hierarchy import resolve_hierarchy
from changeledger.operators.joins import lookup_join
from changeledger.operators.versions import current
from changeledger.plans.claims import is_spend
from changeledger.sources.tables import read_feed, read_feeds


def manager_chains(employees: DataFrame) -> DataFrame:
    """Resolve each employee's reporting line to a root, a missing manager or a cycle."""
    return resolve_hierarchy(_reporting_lines(employees), "employee_id", "manager_id")


def team_spend(employees: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each employee's own spend and the total including all direct and indirect reports."""
    employee_spend = (
        _reporting_lines(employees)
        .join(_spend_by(claims, "employee_id"), "employee_id", "left")
        .fillna(0, ["claims"])
        .withColumns(
            {"spend": coalesce_zero("spend"), "members": F.lit(1).cast("long")}
        )
    )
    team_totals = resolve_hierarchy(
        employee_spend, "employee_id", "manager_id", ["members", "claims", "spend"]
    )
    return team_totals.select(
        "employee_id",
        *alias_columns(
            team_size="total_members",
            own_spend="spend",
            team_claims="total_claims",
            team_spend=F.col("total_spend").cast(TOTAL_TYPE),
        ),
    )


def linked_claim_groups(lines: DataFrame) -> DataFrame:
    """Group the claims that are linked, directly or transitively, by moved line items."""
    return find_connected_components(lines, member="claim_id", shared="line_item_id")


def supplier_identity_groups(suppliers: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each supplier with its identity group and that group's total spend.

    Suppliers are grouped if they ever shared a name or VAT number, ignoring spaces and case.
    """

    def build_match_key(column: str) -> Column:
        normalized = normalize_identifier(column)
        return F.when(normalized != "", F.concat(F.lit(f"{column}:"), normalized))

    match_keys = F.explode(
        F.array(build_match_key("supplier_name"), build_match_key("vat_number"))
    )
    groups = find_connected_components(
        suppliers.withColumn("known_as", match_keys), "supplier_id", "known_as"
    )
    members = (
        suppliers.select("supplier_id")
        .distinct()
        .join(groups, "supplier_id", "left")
        .select("supplier_id", F.coalesce("group_id", "supplier_id").alias("group_id"))
    )
    group_totals = (
        members.join(_spend_by(claims, "supplier_id"), "supplier_id", "left")
        .groupBy("group_id")
        .agg(
            *alias_columns(
                group_size=F.count("*"), group_spend=coalesce_zero(F.sum("spend"))
            )
        )
    )
    return lookup_join(members, group_totals, "group_id")


def run_manager_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every reporting line, detecting missing managers and cycles."""
    return manager_chains(read_feed(spark, data_dir, EMPLOYEES))


def run_team_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll spend up the management hierarchy."""
    return team_spend(*read_feeds(spark, data_dir, EMPLOYEES, CLAIMS))


def run_linked_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the claims that are linked by moved line items."""
    return linked_claim_groups(read_feed(spark, data_dir, LINES))


def run_supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the supplier records that refer to the same company, and total each group's spend."""
    return supplier_identity_groups(*read_feeds(spark, data_dir, SUPPLIERS, CLAIMS))


def _reporting_lines(employees: DataFrame) -> DataFrame:
    return current(employees, "employee_id").select("employee_id", "manager_id")


def _spend_by(claims: DataFrame, group_key: str) -> DataFrame:
    return (
        current(claims, "claim_id")
        .filter(is_spend("status"))
        .groupBy(group_key)
        .agg(*alias_columns(claims=F.count("*"), spend=F.sum("total_amount")))
    )
