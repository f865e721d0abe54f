"""Schemas and key columns of the source tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, CREDIT_ID, LOAN_ID)

SPLIT = "split"
TRAIN, TEST = "train", "test"
TARGET = "target"
FOLD = "fold"
FEATURES = "features"

ROW_KEY = (SPLIT, APPLICANT_ID)
"""Composite key of any table that combines training and test applicants."""

NON_FEATURE_COLUMNS = (SPLIT, *ID_COLUMNS, TARGET, FOLD)


def _make_fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()

_APPLICATION_FIELDS = [
    *_make_fields(
        _TEXT,
        """name_contract_type code_gender flag_own_car flag_own_realty name_type_suite
        name_income_type name_education_type name_family_status name_housing_type occupation_type
        weekday_appr_process_start organization_type fondkapremont_mode housetype_mode
        wallsmaterial_mode emergencystate_mode""",
    ),
    *_make_fields(
        _DOUBLE,
        """amt_income_total amt_credit amt_annuity amt_goods_price cnt_children cnt_fam_members
        own_car_age days_birth days_employed days_registration days_last_phone_change
        ext_source_1 ext_source_2 ext_source_3 obs_30_cnt_social_circle def_30_cnt_social_circle
        amt_req_credit_bureau_hour amt_req_credit_bureau_day nonlivingapartments_avg""",
    ),
    *_make_fields(
        _INT,
        """flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email
        flag_document_2 flag_document_3 flag_document_4 reg_region_not_live_region""",
    ),
]

_TABLE_FIELDS = {
    "application_train": [
        *_make_fields(_LONG, APPLICANT_ID),
        *_make_fields(_INT, TARGET),
        *_APPLICATION_FIELDS,
    ],
    "application_test": [*_make_fields(_LONG, APPLICANT_ID), *_APPLICATION_FIELDS],
    "bureau": [
        *_make_fields(_LONG, "sk_id_bureau sk_id_curr"),
        *_make_fields(_TEXT, "credit_active credit_currency credit_type"),
        *_make_fields(
            _DOUBLE,
            """days_credit credit_day_overdue days_credit_enddate days_credit_update
            cnt_credit_prolong amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt
            amt_credit_sum_overdue amt_credit_sum_limit amt_annuity""",
        ),
    ],
    "bureau_balance": [
        *_make_fields(_LONG, "sk_id_bureau"),
        *_make_fields(_INT, "months_balance"),
        *_make_fields(_TEXT, "status"),
    ],
    "previous_application": [
        *_make_fields(_LONG, "sk_id_prev sk_id_curr"),
        *_make_fields(
            _TEXT,
            """name_contract_status name_goods_category name_seller_industry
            name_cash_loan_purpose code_reject_reason product_combination name_type_suite
            flag_last_appl_per_contract name_payment_type name_client_type""",
        ),
        *_make_fields(
            _DOUBLE,
            """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price
            hour_appr_process_start rate_down_payment days_decision cnt_payment
            days_first_drawing days_first_due days_last_due_1st_version days_last_due
            days_termination rate_interest_primary rate_interest_privileged
            nflag_last_appl_in_day""",
        ),
    ],
    "pos_cash_balance": [
        *_make_fields(_LONG, "sk_id_prev sk_id_curr"),
        *_make_fields(_TEXT, "name_contract_status"),
        *_make_fields(_INT, "months_balance"),
        *_make_fields(_DOUBLE, "cnt_instalment cnt_instalment_future"),
        *_make_fields(_INT, "sk_dpd"),
    ],
    "credit_card_balance": [
        *_make_fields(_LONG, "sk_id_prev sk_id_curr"),
        *_make_fields(_TEXT, "name_contract_status"),
        *_make_fields(_INT, "months_balance sk_dpd sk_dpd_def"),
        *_make_fields(
            _DOUBLE,
            """amt_drawings_atm_current amt_drawings_current amt_drawings_other_current
            amt_inst_min_regularity amt_receivable_principal amt_recivable
            cnt_drawings_atm_current cnt_drawings_current cnt_drawings_other_current
            cnt_drawings_pos_current cnt_instalment_mature_cum""",
        ),
    ],
    "installments_payments": [
        *_make_fields(_LONG, "sk_id_prev sk_id_curr"),
        *_make_fields(
            _DOUBLE,
            "num_instalment_version days_instalment days_entry_payment amt_instalment amt_payment",
        ),
    ],
    "csv_archives": [
        *_make_fields(_LONG, "archive_id"),
        *_make_fields(_TEXT, "file_name"),
        *_make_fields(BinaryType(), "content"),
    ],
    "model_predictions": [
        *_make_fields(_LONG, APPLICANT_ID),
        *_make_fields(_TEXT, "split model"),
        *_make_fields(_INT, "run"),
        *_make_fields(_DOUBLE, "prediction"),
    ],
    "external_predictions": [
        *_make_fields(_LONG, APPLICANT_ID),
        *_make_fields(_TEXT, SPLIT),
        *_make_fields(_INT, "fold_id"),
        *_make_fields(_DOUBLE, "prediction"),
    ],
    "sample_submission": [
        *_make_fields(_LONG, APPLICANT_ID),
        *_make_fields(_DOUBLE, TARGET),
    ],
}

SCHEMAS = {table: StructType(fields) for table, fields in _TABLE_FIELDS.items()}

PRIMARY_KEYS = {
    "application_train": (APPLICANT_ID,),
    "application_test": (APPLICANT_ID,),
    "bureau": (CREDIT_ID,),
    "previous_application": (LOAN_ID,),
    "csv_archives": ("archive_id",),
    "model_predictions": ("model", "run", SPLIT, APPLICANT_ID),
    "external_predictions": (SPLIT, "fold_id", APPLICANT_ID),
    "sample_submission": (APPLICANT_ID,),
}

HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)

DAYS_PLACEHOLDER = 365243
"""Sentinel value in the `days_*` columns for an event that never occurred."""
