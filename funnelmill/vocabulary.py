"""Business labels for segments, roles, sources and stages."""

# The label for a rollup row that totals over a dimension.
ALL = "All"

SEGMENTS = ("SMB", "Mid-Market", "Enterprise")
ROLES = ("SDR", "AE", "AM")
LEAD_SOURCES = (
    "Inbound",
    "Outbound",
    "Partner",
    "Event",
    "Referral",
    "Content",
    "Paid",
)

# Lead lifecycle stages, in funnel order.
LIFECYCLE_STAGES = ("New", "MQL", "SAL", "SQL", "Opportunity")

# Deal stages, indexed by stage number.
DEAL_STAGES = (
    "Prospecting",
    "Discovery",
    "Demo",
    "Proposal",
    "Negotiation",
    "Closed Won",
    "Closed Lost",
)
SELLING_STAGES = (1, 2, 3, 4)
WON_STAGE = DEAL_STAGES.index("Closed Won")

NEW_BUSINESS = "New Business"
REPORTING_CURRENCY = "USD"
