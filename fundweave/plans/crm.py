"""Fundraising CRM jobs: staging views, the donor and campaign marts, summaries, checks.

The marts are stored as tables that are replaced whole (see ``fundweave.sinks.tables``);
staging models are views, so they always reflect the raw tables.  The reporting date
defaults to today (UTC) or the session setting ``fundweave.as_of``; pass ``as_of`` to report
on another date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.operators import campaigns as camp
from fundweave.operators import checks
from fundweave.operators import gift_credit
from fundweave.operators import giving
from fundweave.operators import near_matches
from fundweave.operators import people
from fundweave.operators import regular_giving
from fundweave.operators import repeat_giving
from fundweave.operators import response_sets
from fundweave.operators import staging
from fundweave.operators.current_state import latest_by_key
from fundweave.session import run_dir, store_step
from fundweave.sinks.tables import publish_view, replace_table
from fundweave.sources.tables import read_table

CONTACT_MART = "contact"
CAMPAIGN_MART = "campaign_performance"

# Model -> key column checked for uniqueness and presence.
MODEL_KEYS = {
    "stg_contacts": "contact_id",
    "stg_opportunities": "opportunity_id",
    "stg_campaigns": "campaign_id",
    "stg_campaign_members": "campaign_member_id",
    CONTACT_MART: "contact_id",
    CAMPAIGN_MART: "campaign_id",
}


def report_date(spark: SparkSession, as_of: str | None = None) -> str:
    return (as_of or spark.conf.get("fundweave.as_of", None)
            or dt.datetime.now(dt.timezone.utc).date().isoformat())


def staged(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """A staging model computed from its raw table (not published)."""
    return staging.stage(model, read_table(spark, base_dir, staging.STAGED_SOURCE[model]))


def staged_once(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """A staging model over the newest version of each record, so that copies and earlier
    versions don't count; rows without an id are left out."""
    return staging.stage(model, newest_rows(spark, base_dir, staging.STAGED_SOURCE[model]))


def publish_staging_views(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Publish the four staging models as views and return them by name."""
    return {model: publish_view(staged(spark, base_dir, model), model)
            for model in staging.STAGED_FIELDS}


def staged_contacts_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish and return the staged contacts view."""
    return publish_view(staged(spark, base_dir, "stg_contacts"), "stg_contacts")


def staged_opportunities_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish and return the staged gifts view."""
    return publish_view(staged(spark, base_dir, "stg_opportunities"), "stg_opportunities")


def staged_campaigns_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish and return the staged campaigns view."""
    return publish_view(staged(spark, base_dir, "stg_campaigns"), "stg_campaigns")


def staged_campaign_members_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish and return the staged campaign members view."""
    return publish_view(staged(spark, base_dir, "stg_campaign_members"), "stg_campaign_members")


def won_gift_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged gifts whose is_won is true, every row kept."""
    return giving.won_gifts(staged(spark, base_dir, "stg_opportunities"))


def donor_totals_by_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won total and won row count per contact id, NULL contact as one group."""
    return giving.donor_totals(staged(spark, base_dir, "stg_opportunities"))


def average_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the mean of the per-contact won totals (NULL contact as one donor)."""
    return giving.historical_ltv(donor_totals_by_contact(spark, base_dir))


def contact_giving_rows(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """The donor mart as a lazy frame (not stored)."""
    return giving.contact_giving(staged(spark, base_dir, "stg_contacts"),
                                 staged(spark, base_dir, "stg_opportunities"),
                                 report_date(spark, as_of))


def stored_pair_totals(gifts: DataFrame) -> DataFrame:
    """The gift sums that both marts start from, stored so that the gifts are read once."""
    return store_step(giving.pair_totals(gifts), "pair_totals")


def campaign_performance_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The campaign mart as a lazy frame (not stored)."""
    gifts = staged(spark, base_dir, "stg_opportunities")
    return camp.campaign_performance(staged(spark, base_dir, "stg_campaigns"),
                                     staged(spark, base_dir, "stg_campaign_members"),
                                     gifts, stored_pair_totals(gifts))


def build_contact_mart(spark: SparkSession, base_dir: str, as_of: str | None = None, root: str | None = None,
                       views: dict | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Stage contacts and gifts, compute the donor mart, store it sorted by giving."""
    views = views or publish_staging_views(spark, base_dir)
    donors = giving.contact_giving(views["stg_contacts"], views["stg_opportunities"],
                                   report_date(spark, as_of), pairs)
    return replace_table(giving.contacts_by_giving(donors), CONTACT_MART,
                         root or run_dir(spark, "crm"))


def build_campaign_mart(spark: SparkSession, base_dir: str, root: str | None = None,
                        views: dict | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Stage campaigns, members and gifts, compute the campaign mart, store it sorted."""
    views = views or publish_staging_views(spark, base_dir)
    gifts = views["stg_opportunities"]
    performance = camp.campaign_performance(views["stg_campaigns"], views["stg_campaign_members"], gifts,
                                            stored_pair_totals(gifts) if pairs is None else pairs)
    return replace_table(camp.campaigns_by_ltv(performance), CAMPAIGN_MART, root or run_dir(spark, "crm"))


def build_models(spark: SparkSession, base_dir: str, as_of: str | None = None,
                 root: str | None = None) -> dict[str, DataFrame]:
    """Publish the four staging views, then store both marts; returns every model."""
    root = root or run_dir(spark, "crm")
    models = publish_staging_views(spark, base_dir)
    pairs = stored_pair_totals(models["stg_opportunities"])
    return models | {CONTACT_MART: build_contact_mart(spark, base_dir, as_of, root, models, pairs),
                     CAMPAIGN_MART: build_campaign_mart(spark, base_dir, root, models, pairs)}


def crm_model_build(spark: SparkSession, base_dir: str, as_of: str | None = None,
                    root: str | None = None) -> DataFrame:
    """Build all six models and report (model, kind, row_count).

    The six counts are one union of global aggregates, evaluated by one Spark job.
    """
    models = build_models(spark, base_dir, as_of, root)
    parts = []
    for name, df in models.items():
        kind = "view" if name in staging.STAGED_FIELDS else "table"
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("model"), F.lit(kind).alias("kind"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def crm_model_test(spark: SparkSession, base_dir: str, as_of: str | None = None,
                   root: str | None = None) -> DataFrame:
    """Build the models, then run all twelve key checks; failing checks stop nothing."""
    models = build_models(spark, base_dir, as_of, root)
    return checks.check_report({name: (models[name], key) for name, key in MODEL_KEYS.items()})


def contact_giving_report(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Build the stored donor mart and return it."""
    return build_contact_mart(spark, base_dir, as_of)


def campaign_performance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the stored campaign mart and return it."""
    return build_campaign_mart(spark, base_dir)


def giving_tier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts, donors and total giving per giving tier of the donor mart."""
    return giving.giving_tier_summary(contact_giving_rows(spark, base_dir))


def frequency_band_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts and gift counts per frequency band of the donor mart."""
    return giving.frequency_band_summary(contact_giving_rows(spark, base_dir))


def campaign_response_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member rows, responding rows, distinct responders and response rate per campaign."""
    return camp.campaign_response_rate(staged(spark, base_dir, "stg_campaign_members"))


def approx_donors_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct responding contacts and exact responding rows per campaign."""
    return camp.approx_donors_per_campaign(read_table(spark, base_dir, "crm_campaign_member"))


def gift_quantile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of won gift amounts per gift type."""
    return camp.gift_amount_quantiles(read_table(spark, base_dir, "crm_opportunity"))


def raw_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated Ids of all four raw CRM tables, tagged with the table name."""
    out = None
    for name in ("crm_contact", "crm_opportunity", "crm_campaign", "crm_campaign_member"):
        part = (checks.check_unique(read_table(spark, base_dir, name), "Id")
                .select(F.lit(name).alias("model"), "key_value", "n_records"))
        out = part if out is None else out.unionByName(part)
    return out


def contacts_missing_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged contact rows whose contact_id is NULL."""
    return checks.check_not_null(staged(spark, base_dir, "stg_contacts"), "contact_id")


# (child model, child column, parent model, parent column) of each documented foreign key.
RELATIONSHIPS = [
    ("stg_campaign_members", "campaign_id", "stg_campaigns", "campaign_id"),
    ("stg_campaign_members", "contact_id", "stg_contacts", "contact_id"),
    ("stg_opportunities", "contact_id", "stg_contacts", "contact_id"),
    ("stg_opportunities", "campaign_id", "stg_campaigns", "campaign_id"),
]


def broken_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan foreign-key values of the four documented relations."""
    out = None
    for child, child_col, parent, parent_col in RELATIONSHIPS:
        part = (checks.check_relationship(staged(spark, base_dir, child), child_col,
                                          staged(spark, base_dir, parent), parent_col)
                .select(F.lit(f"{child}.{child_col}").alias("relation"), "key_value", "n_records"))
        out = part if out is None else out.unionByName(part)
    return out


def donor_retention_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors per close year and how many gave again the next year."""
    return giving.donor_retention_by_year(staged(spark, base_dir, "stg_opportunities"))


def shared_email_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact ids whose normalised e-mail is shared with another contact id."""
    return checks.shared_email_contacts(staged(spark, base_dir, "stg_contacts"))


def lapsed_donor_report(spark: SparkSession, base_dir: str, min_days: int = 365,
                        as_of: str | None = None) -> DataFrame:
    """Donors whose last won gift is more than ``min_days`` before the reporting date.

    Each donor is listed once and each gift counts once, in its newest version.
    """
    donors = giving.contact_giving(staged_once(spark, base_dir, "stg_contacts"),
                                   staged_once(spark, base_dir, "stg_opportunities"),
                                   report_date(spark, as_of))
    return giving.lapsed_donors(donors, min_days)


def response_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member and responding rows per campaign and member status label."""
    return camp.response_by_status(staged(spark, base_dir, "stg_campaign_members"))


def giving_change_report(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Each donor's last full year of giving against the year before, as a change band;
    each gift counts once, in its newest version."""
    return giving.giving_change(staged_once(spark, base_dir, "stg_opportunities"),
                                report_date(spark, as_of))


def cohort_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won giving per first-gift-year cohort and years since the first gift;
    each gift counts once, in its newest version."""
    return giving.donor_cohort_giving(staged_once(spark, base_dir, "stg_opportunities"))


def cost_per_donor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per acquired donor and per responding member for campaigns with a positive cost."""
    return camp.campaign_cost_per_donor(campaign_performance_rows(spark, base_dir),
                                        staged(spark, base_dir, "stg_campaign_members"))


def second_gift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-gift month: donors, how many gave again within a year, and the share;
    each gift counts once, in its newest version."""
    return giving.second_gift_conversion(staged_once(spark, base_dir, "stg_opportunities"))


def open_pledge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open gifts by close month and stage label; each gift counts once, in its newest version."""
    return giving.open_pledges(staged_once(spark, base_dir, "stg_opportunities"))


def merged_donor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts with the person they belong to and that person's won giving.

    The map from contact to person is stored as table ``contact_person``.
    """
    contacts = newest_rows(spark, base_dir, "crm_contact")
    stored = replace_table(people.person_of_contact(contacts), "contact_person", run_dir(spark, "people"))
    return people.person_giving(stored, newest_rows(spark, base_dir, "crm_opportunity"))


def golden_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person with their newest known details, stored as table ``donor_golden_record``."""
    contacts = newest_rows(spark, base_dir, "crm_contact")
    records = people.golden_records(people.person_of_contact(contacts), contacts)
    return replace_table(records, "donor_golden_record", run_dir(spark, "people"))


def near_match_report(spark: SparkSession, base_dir: str, least: float = 0.7) -> DataFrame:
    """Pairs of contacts with almost the same name and city, to review misspelt duplicates."""
    contacts = newest_rows(spark, base_dir, "crm_contact").select("Id", near_matches.name_and_city().alias("text"))
    return near_matches.similar_pairs(contacts, least, "Id").toDF("contact_id", "other_contact_id", "similarity")


def regular_series_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donors who give monthly, quarterly or yearly, and when their next gift is due."""
    return regular_giving.regular_series(newest_rows(spark, base_dir, "crm_opportunity"))


def response_set_report(spark: SparkSession, base_dir: str, min_contacts: int = 3) -> DataFrame:
    """Sets of campaigns that the same contacts responded to, with the number of contacts."""
    return response_sets.response_sets(newest_rows(spark, base_dir, "crm_campaign_member"), min_contacts)


def newest_rows(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The raw rows of ``table``, each record only in its newest version."""
    return latest_by_key(read_table(spark, base_dir, table), ["Id"], "LastModifiedDate")


def gift_credit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Won gifts and their amount per credited campaign and kind of credit.

    Each gift's credited campaign is stored as table ``gift_credit``.
    """
    credited = gift_credit.credited_gifts(newest_rows(spark, base_dir, "crm_opportunity"),
                                          newest_rows(spark, base_dir, "crm_campaign_member"))
    return gift_credit.credit_totals(replace_table(credited, "gift_credit", run_dir(spark, "credit")))


def repeat_score_report(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """How likely each donor is to give again in the year from ``cutoff`` (the reporting date)."""
    return repeat_giving.repeat_scores(newest_rows(spark, base_dir, "crm_opportunity"),
                                       dt.date.fromisoformat(report_date(spark, cutoff)))
