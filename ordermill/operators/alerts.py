"""Late payments, reminder messages, staff recipients and run notices.

Messages are built as columns (``format_string`` and HTML escaping), so the outbox is an ordinary distributed
table: no row passes through the driver, and delivery is left to whatever reads the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import day_diff, utc_date, utc_text
from ordermill.functions.text import html_escape, money_text, or_blank
from ordermill.operators.cleaning import PROCESSED_TABLES_SQL
from ordermill.session import respread

# Who receives run notices: exact, case- and space-sensitive match on the raw employee file.
RECIPIENT_TEAM = "Tech Team"
RECIPIENT_ROLE = "Data Engineer"


def _late_payments(orders: DataFrame, payments: DataFrame, grace_days: int) -> DataFrame:
    pays = payments.select("order_id", "payment_date")
    ords = orders.select("order_id", "customer_id", "order_date", "total_amount", "currency")
    days = day_diff(utc_date("payment_date"), utc_date("order_date"))
    return (ords.join(pays, "order_id", "inner")
            .withColumn("days_to_pay", days.cast("int"))
            .where(F.col("days_to_pay") > grace_days))


def delayed_payments(orders: DataFrame, payments: DataFrame, grace_days: int = 2) -> DataFrame:
    """One row per payment made more than ``grace_days`` calendar days after its order date."""
    return _late_payments(orders, payments, grace_days).select(
        "order_id", "customer_id", "order_date", "payment_date", "days_to_pay")


def payment_alerts(orders: DataFrame, payments: DataFrame, customers: DataFrame, grace_days: int = 2) -> DataFrame:
    """Late payments with the customer's name and e-mail and the order's amount and currency.

    Order columns are carried through the payment join rather than joining orders a second time.
    """
    late = _late_payments(orders, payments, grace_days)
    cust = respread(customers.select("customer_id", "full_name", "email"))
    return late.join(cust, "customer_id", "inner").select(
        "order_id", "customer_id", "order_date", "payment_date", "days_to_pay", "full_name", "email",
        "total_amount", "currency")


def reminder_outbox(alerts: DataFrame, pay_url: str, sent: DataFrame | None = None) -> DataFrame:
    """One reminder message per alert row, skipping orders already in the sent log.

    ``recipient`` is the e-mail as stored. The subject carries the order id; the HTML body carries the escaped
    name, order id, order date, amount with two decimals, the order's currency and the pay link.
    """
    if sent is not None:
        alerts = alerts.join(sent.select("order_id").distinct(), "order_id", "left_anti")
    link = F.concat(F.lit(pay_url.rstrip("/") + "/"), F.col("order_id"))
    body = F.format_string(
        "<html><body><p>Dear %s,</p>"
        "<p>Our records show that payment for order %s, placed on %s, was received after its due date. "
        "Amount: %s %s.</p>"
        "<p>You can review the order at <a href=\"%s\">%s</a>.</p>"
        "<p>Thank you.</p></body></html>",
        html_escape(or_blank("full_name")),
        html_escape(or_blank("order_id")),
        or_blank(F.date_format(utc_date("order_date"), "yyyy-MM-dd")),
        money_text("total_amount"),
        html_escape(or_blank("currency")),
        html_escape(link),
        html_escape(link),
    )
    return alerts.select(
        "order_id",
        F.col("email").alias("recipient"),
        F.format_string("Payment reminder for order %s", or_blank("order_id")).alias("subject"),
        body.alias("body"),
    )


def notification_recipients(raw_employees: DataFrame) -> DataFrame:
    """Data engineers of the tech team, from the raw file as read (repeated rows stay), NULL e-mails dropped."""
    return (raw_employees
            .where((F.col("team") == RECIPIENT_TEAM) & (F.col("role") == RECIPIENT_ROLE)
                   & F.col("email").isNotNull())
            .select("employee_id", "email"))


def recipient_list(recipients: DataFrame) -> DataFrame:
    """The sending address list: e-mails sorted by code point and joined with ', ' (one row)."""
    return recipients.agg(F.array_join(F.array_sort(F.collect_list("email")), ", ").alias("recipients"))


def run_notices(run_log: DataFrame, recipients: DataFrame) -> DataFrame:
    """One notice per finished attempt ('failed' or 'success') and distinct recipient.

    Rows logged twice count once. The body has the finish time in UTC, stage and table, and the error (failure)
    or output path (success), HTML-escaped with line breaks kept. Every attempt goes to everyone: the address list is
    one value, computed once by a scalar subquery.
    """
    log = run_log.dropDuplicates(["run_id"]).where(F.col("status").isin("failed", "success"))
    to = recipients.where(F.col("email").isNotNull()).agg(F.array_sort(F.collect_set("email")))
    failed = F.col("status") == "failed"
    subject = F.format_string(
        "[%s] %s / %s", F.when(failed, F.lit("ETL failed")).otherwise(F.lit("ETL succeeded")),
        or_blank("stage"), or_blank("table_name"))
    detail = F.when(failed, F.concat(F.lit("<p>Error:</p><pre>"), html_escape(or_blank("error_message")),
                                     F.lit("</pre>")))\
        .otherwise(F.concat(F.lit("<p>Output: "), html_escape(or_blank("output_path")), F.lit("</p>")))
    body = F.concat(
        F.lit("<html><body><p>Finished at (UTC): "), or_blank(utc_text("finished_at")), F.lit("</p>"),
        F.lit("<p>Stage: "), html_escape(or_blank("stage")), F.lit("</p>"),
        F.lit("<p>Table: "), html_escape(or_blank("table_name")), F.lit("</p>"),
        detail, F.lit("</body></html>"))
    addressed = log.select("*", F.explode(to.scalar()).alias("recipient"))
    return addressed.select("run_id", "recipient", subject.alias("subject"), body.alias("body"))


# --- the same results as DuckDB SQL, for tests ---------------------------------------------------------------------------


DELAYED_PAYMENTS_SQL = PROCESSED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, o.order_date, p.payment_date,
       date_diff('day', o.order_date, p.payment_date) AS days_to_pay
FROM p_orders o JOIN p_payments p ON o.order_id = p.order_id
WHERE date_diff('day', o.order_date, p.payment_date) > 2"""

PAYMENT_ALERTS_SQL = PROCESSED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, o.order_date, p.payment_date,
       date_diff('day', o.order_date, p.payment_date) AS days_to_pay, c.full_name, c.email, o.total_amount,
       o.currency
FROM p_orders o JOIN p_payments p ON o.order_id = p.order_id JOIN p_customers c ON o.customer_id = c.customer_id
WHERE date_diff('day', o.order_date, p.payment_date) > 2"""

NOTIFICATION_RECIPIENTS_SQL = """
SELECT employee_id, email FROM raw_employees
WHERE team = 'Tech Team' AND role = 'Data Engineer' AND email IS NOT NULL"""
