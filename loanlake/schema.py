"""Column registry for the loan tables.

One place holds every target table's columns, declared types and NOT NULL
keys, the named column groups of the raw extract, and the row filter of the
two flagged tables. Projections, type conversion, catalog DDL and the quality
checks are all generated from it, so the tables cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared columns of the seven warehouse tables, in declared order:
# "name type", with "!" marking a NOT NULL column.
LOANS_DDL = """
loan_id bigint !, borrower_id bigint, issue_d timestamp_ntz, term int, loan_amnt double,
funded_amnt double, funded_amnt_inv double, int_rate double, installment double, grade string,
sub_grade string, initial_list_status string, application_type string, verification_status string,
verification_status_joint string, pymnt_plan string, url string, descrb string, purpose string,
title string, dti double, dti_joint double
"""

BORROWERS_DDL = """
borrower_id bigint !, annual_inc double, annual_inc_joint double, emp_length string,
emp_title string, home_ownership string, zip_code string, addr_state string
"""

PAYMENT_DDL = """
loan_id bigint, loan_status string, total_pymnt double, last_pymnt_amnt double, recoveries double,
collection_recovery_fee double, out_prncp double, out_prncp_inv double, total_pymnt_inv double,
total_rec_prncp double, total_rec_int double, total_rec_late_fee double,
next_pymnt_d timestamp_ntz, last_pymnt_d timestamp_ntz
"""

CREDIT_HISTORY_DDL = """
borrower_id bigint !, earliest_cr_line timestamp_ntz, last_credit_pull_d timestamp_ntz,
acc_now_delinq int, acc_open_past_24mths int, all_util double, avg_cur_bal double,
bc_open_to_buy double, bc_util double, chargeoff_within_12_mths double,
collections_12_mths_ex_med double, delinq_2yrs double, delinq_amnt double, il_util double,
inq_fi int, inq_last_12m int, inq_last_6mths int, max_bal_bc double, mo_sin_old_il_acct int,
mo_sin_old_rev_tl_op int, mo_sin_rcnt_rev_tl_op int, mo_sin_rcnt_tl int, mort_acc int,
mths_since_last_delinq int, mths_since_last_major_derog int, mths_since_last_record int,
mths_since_rcnt_il int, mths_since_recent_bc int, mths_since_recent_bc_dlq int,
mths_since_recent_inq int, mths_since_recent_revol_delinq int, num_accts_ever_120_pd int,
num_actv_bc_tl int, num_actv_rev_tl int, num_bc_sats int, num_bc_tl int, num_il_tl int,
num_op_rev_tl int, num_rev_accts int, num_rev_tl_bal_gt_0 int, num_sats int, num_tl_120dpd_2m int,
num_tl_30dpd int, num_tl_90g_dpd_24m int, num_tl_op_past_12m int, open_acc int, open_acc_6m int,
open_il_12m int, open_il_24m int, open_act_il int, open_rv_12m int, open_rv_24m int,
pct_tl_nvr_dlq double, percent_bc_gt_75 double, policy_code int, pub_rec int,
pub_rec_bankruptcies int, revol_bal double, revol_util double, tax_liens double,
tot_coll_amt double, tot_cur_bal double, tot_hi_cred_lim double, total_acc double,
total_bal_ex_mort double, total_bal_il double, total_bc_limit double, total_cu_tl double,
total_il_high_credit_limit double, sec_app_open_act_il int, total_rev_hi_lim double,
revol_bal_joint double, sec_app_earliest_cr_line timestamp_ntz, sec_app_inq_last_6mths int,
sec_app_mort_acc double, sec_app_open_acc int, sec_app_revol_util double,
sec_app_num_rev_accts int, sec_app_chargeoff_within_12_mths double,
sec_app_collections_12_mths_ex_med double, sec_app_mths_since_last_major_derog double
"""

SETTLEMENT_DDL = """
loan_id bigint, debt_settlement_flag_date timestamp_ntz, settlement_status string,
settlement_date timestamp_ntz, settlement_amount double, settlement_percentage double,
settlement_term int
"""

HARDSHIP_DDL = """
loan_id bigint, hardship_type string, hardship_reason string, hardship_status string,
deferral_term int, hardship_amount double, hardship_start_date timestamp_ntz,
hardship_end_date timestamp_ntz, payment_plan_start_date timestamp_ntz, hardship_length int,
hardship_dpd int, hardship_loan_status string, orig_projected_additional_accrued_interest double,
hardship_payoff_balance_amount double, hardship_last_payment_amount double
"""

STATE_DEMO_DDL = """
state_code string !, state_name string, median_age double, avg_house_size double, pop_total bigint,
foreign_born bigint, no_vetagans bigint, pop_male bigint, pop_female bigint,
pop_american_natives bigint, pop_asian bigint, pop_black bigint, pop_hispanic bigint,
pop_white bigint
"""

# Raw extract columns that land under another name in a target table.
RENAMED_FROM_RAW = {"descrb": "desc"}

# The eleven month-year text columns of the raw extract.
DATE_COLUMNS = [
    "issue_d", "earliest_cr_line", "last_credit_pull_d", "sec_app_earliest_cr_line",
    "next_pymnt_d", "last_pymnt_d", "debt_settlement_flag_date", "settlement_date",
    "hardship_start_date", "hardship_end_date", "payment_plan_start_date",
]

SETTLEMENT_FLAG = "debt_settlement_flag"
HARDSHIP_FLAG = "hardship_flag"

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type_name: str
    nullable: bool

    @property
    def data_type(self) -> T.DataType:
        return _TYPES[self.type_name]

    @property
    def raw_name(self) -> str:
        return RENAMED_FROM_RAW.get(self.name, self.name)


def parse_ddl(ddl: str) -> list[Column]:
    cols = []
    for item in ddl.replace("\n", " ").split(","):
        parts = item.split()
        if not parts:
            continue
        cols.append(Column(parts[0], parts[1], nullable=not (len(parts) > 2 and parts[2] == "!")))
    return cols


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    flag: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def value_columns(self) -> list[Column]:
        """Columns that come from the raw extract (everything but the generated keys)."""
        return [c for c in self.columns if c.name not in ("loan_id", "borrower_id")]

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.data_type, c.nullable) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type_name.upper()}{'' if c.nullable else ' NOT NULL'}"
                         for c in self.columns)


LOANS = Table("loans", tuple(parse_ddl(LOANS_DDL)), key="loan_id")
BORROWERS = Table("borrowers", tuple(parse_ddl(BORROWERS_DDL)), key="borrower_id")
CREDIT_HISTORY = Table("credit_history", tuple(parse_ddl(CREDIT_HISTORY_DDL)), key="borrower_id")
PAYMENT = Table("payment", tuple(parse_ddl(PAYMENT_DDL)), key="loan_id")
SETTLEMENT = Table("bad_debt_settlement", tuple(parse_ddl(SETTLEMENT_DDL)), key="loan_id",
                   flag=SETTLEMENT_FLAG)
HARDSHIP = Table("hardship", tuple(parse_ddl(HARDSHIP_DDL)), key="loan_id", flag=HARDSHIP_FLAG)
STATE_DEMO = Table("state_demo", tuple(parse_ddl(STATE_DEMO_DDL)), key="state_code")

# The six loan tables in the order the split writes them.
LOAN_TABLES = [LOANS, BORROWERS, CREDIT_HISTORY, PAYMENT, SETTLEMENT, HARDSHIP]
ALL_TABLES = LOAN_TABLES + [STATE_DEMO]
TABLES_BY_NAME = {t.name: t for t in ALL_TABLES}

# Named groups of raw extract columns. Payment, settlement and hardship data
# are only known after origination (look-ahead), so models must not use them.
LOAN_GROUP = [c.raw_name for c in LOANS.value_columns]
COLUMN_GROUPS: dict[str, list[str]] = {
    "source_ids": ["id", "member_id"],
    "loan": LOAN_GROUP,
    "borrower_numeric": ["annual_inc", "annual_inc_joint", "emp_length"],
    "borrower_categorical": ["emp_title", "home_ownership", "zip_code", "addr_state"],
    "credit_history": [c.name for c in CREDIT_HISTORY.value_columns],
    "payment": [c.name for c in PAYMENT.value_columns],
    "settlement": [SETTLEMENT_FLAG] + [c.name for c in SETTLEMENT.value_columns],
    "hardship": [HARDSHIP_FLAG] + [c.name for c in HARDSHIP.value_columns],
    "other": ["disbursement_method"],
}
LOOK_AHEAD_GROUPS = {"payment", "settlement", "hardship"}
GROUP_TARGET_TABLE = {
    "loan": "loans", "borrower_numeric": "borrowers", "borrower_categorical": "borrowers",
    "credit_history": "credit_history", "payment": "payment",
    "settlement": "bad_debt_settlement", "hardship": "hardship",
}

# Columns that hold joint-application (second applicant) data.
JOINT_COLUMNS = ["annual_inc_joint", "dti_joint", "verification_status_joint", "revol_bal_joint"] + [
    c.name for c in CREDIT_HISTORY.value_columns if c.name.startswith("sec_app_")]

# Loan statuses that count as a bad loan.
BAD_STATUSES = ["Charged Off", "Default"]
# Statuses of a loan that has finished (paid off or gone bad).
FINISHED_STATUSES = ["Fully Paid", "Charged Off", "Default"]


def group_of(column: str) -> str | None:
    for group, members in COLUMN_GROUPS.items():
        if column in members:
            return group
    return None
