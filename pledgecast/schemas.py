"""Column names and table schemas shared by all jobs."""

# Campaign export fields, in file order. All are read as strings.
CAMPAIGN_FIELDS = (
    "project_id",
    "name",
    "description",
    "goal",
    "keywords",
    "disable_communication",
    "country",
    "currency",
    "deadline",
    "state_changed_at",
    "created_at",
    "launched_at",
    "backers_count",
    "final_status",
)
EXPORT_SCHEMA = ", ".join(f"{field} string" for field in CAMPAIGN_FIELDS)

# The label column (campaign outcome) and the two classes the classifier predicts.
LABEL = "final_status"
FAILED, FUNDED = 0, 1

_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
_UNLABELLED_SCHEMA = (
    "row_id bigint, project_id string, text string, goal int, country2 string, currency2 string, "
    "launched_at2 string, days_campaign int, hours_prepa double"
)

TABLE_SCHEMAS = {
    "text_lines": _LINES_SCHEMA,
    "campaign_csv_lines": _LINES_SCHEMA,
    "partner_csv_lines": _LINES_SCHEMA,
    "raw_campaigns": f"record_id bigint, exported_at timestamp_ntz, {EXPORT_SCHEMA}",
    "training_campaigns": f"{_UNLABELLED_SCHEMA}, final_status int",
    "live_campaigns": _UNLABELLED_SCHEMA,
    "score_log": (
        "score_id bigint, model_id bigint, project_id string, scored_at timestamp_ntz, "
        "country2 string, probability double, final_status int"
    ),
    "stop_words": "lang string, word string",
    "documents": "doc_id bigint, text string",
}
