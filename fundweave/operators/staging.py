"""Staging models: keep a fixed list of raw CRM fields and rename them to snake case.

No casts, filters or deduplication happen here: repeated rows, later versions of one id,
NULL ids and deleted rows all pass through, so the marts see exactly what the CRM holds.
Each mapping lists (raw name, staged name) in output order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw contact field -> staged name.
CONTACT_FIELDS = [
    ("Id", "contact_id"), ("FirstName", "first_name"), ("LastName", "last_name"),
    ("Email", "email"), ("Phone", "phone"), ("MailingCity", "mailing_city"),
    ("MailingState", "mailing_state"), ("MailingPostalCode", "mailing_postal_code"),
    ("MailingCountry", "mailing_country"), ("CreatedDate", "created_date"),
]

# Raw opportunity (gift) field -> staged name.
OPPORTUNITY_FIELDS = [
    ("Id", "opportunity_id"), ("ContactId", "contact_id"), ("CampaignId", "campaign_id"),
    ("Name", "opportunity_name"), ("Amount", "amount"), ("CloseDate", "close_date"),
    ("StageName", "stage_name"), ("IsClosed", "is_closed"), ("IsWon", "is_won"),
    ("Type", "opportunity_type"), ("CreatedDate", "created_date"),
]

# Raw campaign field -> staged name.
CAMPAIGN_FIELDS = [
    ("Id", "campaign_id"), ("Name", "campaign_name"), ("Type", "campaign_type"),
    ("Status", "campaign_status"), ("StartDate", "start_date"), ("EndDate", "end_date"),
    ("ActualCost", "actual_cost"), ("Description", "description"), ("IsActive", "is_active"),
    ("CreatedDate", "created_date"),
]

# Raw campaign member field -> staged name.
CAMPAIGN_MEMBER_FIELDS = [
    ("Id", "campaign_member_id"), ("CampaignId", "campaign_id"), ("ContactId", "contact_id"),
    ("Status", "member_status"), ("HasResponded", "has_responded"),
    ("FirstRespondedDate", "first_responded_date"), ("CreatedDate", "created_date"),
]

STAGED_FIELDS = {
    "stg_contacts": CONTACT_FIELDS,
    "stg_opportunities": OPPORTUNITY_FIELDS,
    "stg_campaigns": CAMPAIGN_FIELDS,
    "stg_campaign_members": CAMPAIGN_MEMBER_FIELDS,
}

# Which raw table each staging model reads.
STAGED_SOURCE = {
    "stg_contacts": "crm_contact",
    "stg_opportunities": "crm_opportunity",
    "stg_campaigns": "crm_campaign",
    "stg_campaign_members": "crm_campaign_member",
}


def rename_fields(raw: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Project and rename; a pure projection, so it folds into the scan."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in fields])


def stg_contacts(raw: DataFrame) -> DataFrame:
    return rename_fields(raw, CONTACT_FIELDS)


def stg_opportunities(raw: DataFrame) -> DataFrame:
    return rename_fields(raw, OPPORTUNITY_FIELDS)


def stg_campaigns(raw: DataFrame) -> DataFrame:
    return rename_fields(raw, CAMPAIGN_FIELDS)


def stg_campaign_members(raw: DataFrame) -> DataFrame:
    return rename_fields(raw, CAMPAIGN_MEMBER_FIELDS)


def stage(model: str, raw: DataFrame) -> DataFrame:
    """Stage one raw table by model name, e.g. ``stage('stg_contacts', raw)``."""
    return rename_fields(raw, STAGED_FIELDS[model])
