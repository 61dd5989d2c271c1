"""Declared schemas of the three ledger tables and of the stored report.

Names are the lower-case forms the loaders return. The source system spells
two receipt columns wrongly; ``SOURCE_ALIASES`` lists the spellings accepted
for them.
"""

from pyspark.sql import types as T

L, S, D = T.LongType(), T.StringType(), T.DateType()

# One billed stage of a booking (payment_schedule).
SCHEDULE = T.StructType(
    [
        T.StructField("id", L, False),
        T.StructField("percent", L),
        T.StructField("gstper", L),
        T.StructField("invoice_no", L),
        T.StructField("invoice_on", D),
        T.StructField("due_date", D),
        T.StructField("amount", L),
        T.StructField("gst", S),
        T.StructField("total_amount", L),
        T.StructField("total_paid_amount", L),
        T.StructField("total_balance_amount", L),
        T.StructField("stage", S),
        T.StructField("stage_name", S),
        T.StructField("booking_id", L),
        T.StructField("payment_schedule_id", L),
    ]
)

# Part of a receipt applied to a stage, or held as an advance (receipt_allocations).
ALLOCATIONS = T.StructType(
    [
        T.StructField("id", L, False),
        T.StructField("against", S),
        T.StructField("amount", L),
        T.StructField("object_id", L),
        T.StructField("content_type_id", L),
        T.StructField("receipt_id", L),
    ]
)

# One customer payment (customer_receipts), with corrected column names.
RECEIPTS = T.StructType(
    [
        T.StructField("id", L, False),
        T.StructField("receipt_no", L),
        T.StructField("mode_of_pay", S),
        T.StructField("transaction_details", S),
        T.StructField("bank_name", S),
        T.StructField("amount", L),
        T.StructField("received_date", D),
        T.StructField("advance_amount", L),
        T.StructField("milestone_amount", L),
        T.StructField("status", S),
        T.StructField("created_on", D),
        T.StructField("bank_details_id", L),
        T.StructField("booking_id", L),
        T.StructField("created_by_id", L),
        T.StructField("customer_receipt_type", S),
        T.StructField("updated_on", S),
    ]
)

# One line of the company's bank statements.
BANK_STATEMENT = T.StructType(
    [
        T.StructField("line_id", L, False),
        T.StructField("bank_details_id", L),
        T.StructField("value_date", D),
        T.StructField("amount", L),
        T.StructField("narrative", S),
    ]
)

# Source spellings accepted for a declared column, besides its own name.
SOURCE_ALIASES = {
    "received_date": ("recieved_date",),
    "customer_receipt_type": ("customer_receipt_tpye",),
}

# Source table names of the three ledgers.
SCHEDULE_TABLE = "payment_schedule"
ALLOCATIONS_TABLE = "receipt_allocations"
RECEIPTS_TABLE = "customer_receipts"
BANK_STATEMENT_TABLE = "bank_statement"

MONEY = T.DecimalType(10, 2)

# The twelve-column stored report model.
STORED_REPORT = T.StructType(
    [
        T.StructField("stage_name", S),
        T.StructField("due_date", D),
        T.StructField("initial_amount", MONEY),
        T.StructField("received_date", D),
        T.StructField("customer_receipt_type", S),
        T.StructField("received_amount", MONEY),
        T.StructField("receipt_id", L),
        T.StructField("date_difference", L),
        T.StructField("interest_per", MONEY),
        T.StructField("interest_percentage", MONEY),
        T.StructField("calculated_interest_18_percent", MONEY),
        T.StructField("calculated_interest_gst", MONEY),
    ]
)
