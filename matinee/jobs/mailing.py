"""Render campaign rows as emails that a mail service can send."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, lit, row_number, sha2, when

from matinee.functions.text import escape_html, fill_template
from matinee.plans.campaign import Campaign
from matinee.plans.categories import RECOMMENDATIONS
from matinee.plans.dialects import POSTGRES, Dialect
from matinee.plans.wording import DEFAULT_BRAND
from matinee.sources.store import Store
from matinee.sources.tables import Sources

__all__ = ["campaign_email_render"]

SECTIONS = ("cat_1", "cat_2", "actor")

SUBJECT = "{brand}: more {cat_1} and {actor}, picked for you"

TEXT_BODY = "Your films at {brand}\n\n{sections}\n\nSee you soon,\nthe {brand} team\n"
TEXT_SECTION = "{heading}\n{insight}{titles}"
TEXT_TITLE = "\n  * {title}"

HTML_BODY = (
    '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>{subject}</title></head>'
    "<body><h1>Your films at {brand}</h1>{sections}"
    "<p>See you soon,<br>the {brand} team</p></body></html>"
)
HTML_SECTION = "<h2>{heading}</h2><p>{insight}</p><ol>{titles}</ol>"
HTML_TITLE = "<li>{title}</li>"


def campaign_email_render(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = POSTGRES,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Render one email per campaign row and write the results to `outbox` as JSON Lines."""
    campaign_df = Campaign(Sources(spark, source), dialect, brand).final_data_asset()
    return Store(spark, output)["outbox"].replace(
        render_emails(campaign_df, brand), file_format="json"
    )


def render_emails(campaign_df: DataFrame, brand: str) -> DataFrame:
    """Render a subject, a plain-text body and an HTML body for each campaign row.

    Ties produce multiple rows per customer, numbered by `variant_no`. Send only variant 1 to
    email each customer once. `message_id` depends only on the recipient and the content, so
    a mail service can use it to deduplicate emails across reruns.
    """
    variant_window = Window.partitionBy("customer_id").orderBy(
        "cat_1", "cat_2", "insights_actor"
    )
    subject = fill_template(SUBJECT, brand=lit(brand))
    text_body = fill_template(
        TEXT_BODY,
        brand=lit(brand),
        sections=_render_sections(
            TEXT_SECTION, TEXT_TITLE, "\n\n", lambda value: value
        ),
    )
    html_body = fill_template(
        HTML_BODY,
        brand=escape_html(lit(brand)),
        subject=escape_html(subject),
        sections=_render_sections(HTML_SECTION, HTML_TITLE, "", escape_html),
    )
    emails_df = campaign_df.select(
        "customer_id",
        row_number().over(variant_window).alias("variant_no"),
        subject.alias("subject"),
        text_body.alias("text_body"),
        html_body.alias("html_body"),
    )
    hash_input = concat_ws("\n", "customer_id", "variant_no", "subject", "text_body")
    return emails_df.select(sha2(hash_input, 256).alias("message_id"), "*")


def _render_sections(
    section_template: str,
    title_template: str,
    separator: str,
    escape: Callable[[Column], Column],
) -> Column:
    """Render and concatenate the three sections, skipping null titles."""
    rendered = []
    for section in SECTIONS:
        title_columns = [
            col(f"{section}_reco_{rank}") for rank in range(1, RECOMMENDATIONS + 1)
        ]
        titles = [
            when(
                column.isNotNull(), fill_template(title_template, title=escape(column))
            )
            for column in title_columns
        ]
        rendered.append(
            fill_template(
                section_template,
                heading=escape(col(section)),
                insight=escape(col(f"insights_{section}")),
                titles=concat_ws("", *titles),
            )
        )
    return concat_ws(separator, *rendered)
