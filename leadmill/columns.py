"""Lead schema: column names in table order, grouped by role."""

ID_COLUMNS = ("lead_number", "prospect_id")

# Yes/No fields from the enquiry form.
FLAG_COLUMNS = (
    "do_not_email",
    "do_not_call",
    "search",
    "magazine",
    "newspaper_article",
    "x_education_forums",
    "newspaper",
    "digital_advertisement",
    "through_recommendations",
    "receive_more_updates_about_our_courses",
    "update_me_on_supply_chain_content",
    "get_updates_on_dm_content",
    "i_agree_to_pay_the_amount_through_cheque",
    "a_free_copy_of_mastering_the_interview",
)

# Retraining encodes only these flags as numeric and treats the rest as categorical.
RETRAINING_FLAG_COLUMNS = FLAG_COLUMNS[:9]

# Ordinal grade columns, with values such as "01.High".
INDEX_COLUMNS = ("asymmetrique_activity_index", "asymmetrique_profile_index")

SOURCE_COLUMN = "lead_source"
ACTIVITY_COLUMNS = ("last_activity", "last_notable_activity")
FORM_ANSWER_COLUMNS = (
    "country",
    "specialization",
    "how_did_you_hear_about_x_education",
    "what_matters_most_to_you_in_choosing_a_course",
    "lead_profile",
    "city",
)
CATEGORICAL_COLUMNS = (SOURCE_COLUMN, *ACTIVITY_COLUMNS, *FORM_ANSWER_COLUMNS)

NUMERIC_FEATURES = (
    "total_visits",
    "time_on_site",
    "pages_per_visit",
    "deal_value",
    "contact_attempts",
)

# 1 if the lead converted, 0 if not, null while it is still open.
LABEL_COLUMN = "converted"

STRING_FEATURES = (*FLAG_COLUMNS, *INDEX_COLUMNS, *CATEGORICAL_COLUMNS)
FEATURES = (*STRING_FEATURES, *NUMERIC_FEATURES)
LEAD_COLUMNS = (*ID_COLUMNS, *FEATURES, "notes", LABEL_COLUMN)

NUMERIC_COLUMN_TYPES = {
    "lead_number": "bigint",
    "total_visits": "bigint",
    "time_on_site": "double",
    "pages_per_visit": "double",
    "deal_value": "double",
    "contact_attempts": "bigint",
    LABEL_COLUMN: "int",
}
LEAD_TYPES = {name: NUMERIC_COLUMN_TYPES.get(name, "string") for name in LEAD_COLUMNS}

# Warehouse rows include the source file ID; uploaded leads are not labeled yet.
BATCH_TYPES = {**LEAD_TYPES, "file_id": "bigint"}
UPLOAD_TYPES = {
    "row_id": "bigint",
    "upload_id": "bigint",
    **{
        name: data_type
        for name, data_type in LEAD_TYPES.items()
        if name != LABEL_COLUMN
    },
}

# Columns that record row lineage rather than lead attributes.
METADATA_COLUMNS = ("file_id", "row_id", "upload_id", "run_date", "triggered_by")
