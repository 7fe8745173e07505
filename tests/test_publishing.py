"""Tests for batch job outputs, idempotent reruns and failure recovery."""

import csv
import json
from datetime import date, datetime
from html import unescape
from pathlib import Path

import pytest

from matinee import cli
from matinee.jobs import (
    campaign,
    campaign_sql,
    exports,
    mailing,
    merges,
    merges_sql,
    questions,
    reports,
)
from matinee.plans.dialects import TSQL
from matinee.sources.layouts import CAMPAIGN
from matinee.sources.store import Store
from matinee.sources.tables import MissingValueError
from tests.compare import assert_matches_sql, rows
from tests.shop import Shop, make_dirty_shop


def read_data_lines(table, suffix: str) -> list[str]:
    files = [
        file for folder in table.folders() for file in Path(folder).glob(f"*.{suffix}")
    ]
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def test_null_in_required_column_fails_build(spark, tmp_path, output):
    shop = make_dirty_shop()
    shop.add("film", film_id=999, rental_rate=None)
    with pytest.raises(MissingValueError, match="film.rental_rate"):
        campaign.final_data_asset(spark, shop.write(tmp_path), output)
    assert not Path(output).exists()


def test_answer_questions_rejects_partially_committed_build(
    spark, untidy, small, output, stop_before_commit
):
    campaign.final_data_asset(spark, small, output)
    with stop_before_commit("final_data_asset"):
        campaign.final_data_asset(spark, untidy, output)
    table = Store(spark, output)["final_data_asset"]
    assert_matches_sql(table.read(), small, campaign_sql.FINAL_DATA_ASSET)
    with pytest.raises(ValueError, match="no complete campaign build"):
        questions.answer_questions(spark, output)

    campaign.final_data_asset(spark, untidy, output)
    assert_matches_sql(table.read(), untidy, campaign_sql.FINAL_DATA_ASSET)
    assert not questions.answer_questions(spark, output).isEmpty()


def test_build_resumes_after_crash_unless_dialect_changes(
    spark, untidy, output, stop_before_commit
):
    store = Store(spark, output)
    with stop_before_commit("actor_recommendations"):
        campaign.campaign_build(spark, untidy, output)
    committed_folders = {
        name: store[name].folders()
        for name in campaign.BUILD_STAGES[:15] + campaign.BUILD_SUPPORT
    }

    report = rows(campaign.campaign_build(spark, untidy, output))
    assert [reused for *_, reused in report] == [True] * 15 + [False] * 2
    assert {
        name: store[name].folders() for name in committed_folders
    } == committed_folders
    for name, query in campaign_sql.STAGE_QUERIES.items():
        assert_matches_sql(
            store[name].read(), untidy, campaign_sql.with_campaign_ctes(query)
        )

    assert rows(campaign.campaign_build(spark, untidy, output)) == [
        (*r[:3], True) for r in report
    ]
    tsql_report_df = campaign.campaign_build(
        spark, untidy, output, dialect=TSQL, stop_after=1
    )
    assert rows(tsql_report_df) == [(*report[0][:3], False)]


def test_stage_is_rebuilt_when_sources_change(spark, tmp_path, output):
    shop = Shop()
    shop.film(1, categories=["Noir"])
    for rental_count in (1, 2):
        shop.rent(1, 1)
        report_df = campaign.campaign_build(
            spark, shop.write(tmp_path), output, stop_after=1
        )
        assert rows(report_df) == [(1, "complete_joint_dataset", rental_count, False)]


def test_delivery_upsert_is_idempotent_after_failure_or_success(
    spark, untidy, output, stop_before_commit
):
    store = Store(spark, output)
    with stop_before_commit("current_rental", version=2):
        merges.rental_delivery_upsert(spark, untidy, output)
    initial_count = store["current_rental"].read().count()

    merged_df = merges.rental_delivery_upsert(spark, untidy, output)
    assert_matches_sql(merged_df, untidy, merges_sql.RENTAL_DELIVERY_UPSERT)
    assert {row[-1] for row in rows(merged_df)} == {"inserted", "updated", "unchanged"}
    assert initial_count == merged_df.filter("merge_action != 'inserted'").count()

    rerun_df = merges.rental_delivery_upsert(spark, untidy, output)
    assert rows(rerun_df) == [(*row[:-1], "unchanged") for row in rows(merged_df)]
    assert store["rental_quarantine"].read().count() == 1
    assert {row[0] for row in rows(store["rentals_without_id"].read())} == {
        "history",
        "delivery",
    }


def test_each_batch_is_counted_exactly_once(spark, untidy, output, stop_before_commit):
    with stop_before_commit("running_category_counts", version=3):
        merges.category_counts_incremental(spark, untidy, output)
    assert Store(spark, output)["running_category_counts"].read().agg(
        {"last_batch": "max"}
    ).first() == (2,)
    for _ in range(2):
        counts_df = merges.category_counts_incremental(spark, untidy, output)
        assert_matches_sql(counts_df, untidy, merges_sql.CATEGORY_COUNTS_INCREMENTAL)


def test_incremental_runs_merge_new_rows_and_reject_changed_history(
    spark, tmp_path, output
):
    shop = Shop()
    shop.film(1, categories=["Noir"])

    def add_rental_and_count(month: int, **options) -> int:
        shop.rent(7, 1, at=datetime(2024, month, 2))
        counts_df = merges.category_counts_incremental(
            spark, shop.write(tmp_path / f"{month}"), output, **options
        )
        return counts_df.first().rental_count

    assert add_rental_and_count(10) == 1
    assert add_rental_and_count(11) == 2
    assert (
        add_rental_and_count(
            12, batch_starts=[*merges.DEFAULT_BATCH_STARTS, "2024-11-01"]
        )
        == 3
    )
    with pytest.raises(merges.ChangedHistoryError, match="up to 2024-12-02"):
        add_rental_and_count(3)


def test_campaign_refresh_applies_changes_idempotently(spark, untidy, output):
    changes_df = merges.campaign_refresh_merge(spark, untidy, output)
    assert {action for _, action, *_ in rows(changes_df)} >= {
        "inserted",
        "updated",
        "deleted",
    }
    table = Store(spark, output)["campaign"]
    assert_matches_sql(table.read(), untidy, campaign_sql.FINAL_DATA_ASSET)

    reapplied_df = merges.apply_campaign_changes(table, table.read(), changes_df)
    assert_matches_sql(reapplied_df, untidy, campaign_sql.FINAL_DATA_ASSET)
    rerun_df = merges.campaign_refresh_merge(spark, untidy, output)
    assert {action for _, action, *_ in rows(rerun_df)} == {"unchanged"}


def test_backfill_overwrites_only_requested_month_partitions(spark, tmp_path, output):
    def write_source(category: str, *months: int) -> str:
        shop = Shop()
        shop.film(1, categories=[category])
        for month in months:
            shop.rent(7, 1, at=datetime(2024, month, 29, 23, 59))
        return shop.write(tmp_path / category)

    reports.monthly_top_categories(spark, write_source("Noir", 1, 2, 3, 4), output)
    (folder,) = Store(spark, output)["monthly_top_categories"].folders()
    assert (Path(folder) / "month_start=2024-04-01").is_dir()

    corrected_source = write_source("Heist", 1, 2, 4)
    assert rows(
        reports.monthly_top_categories(
            spark, corrected_source, output, months=["2024-02", "2024-03"]
        )
    ) == [
        (7, date(2024, 1, 1), "Noir", 1, 1),
        (7, date(2024, 2, 1), "Heist", 2, 1),
        (7, date(2024, 4, 1), "Noir", 4, 1),
    ]


def test_sales_are_exported_with_header_and_two_decimals(spark, untidy, output):
    summary_df = reports.sales_by_store(spark, untidy, output)
    header, *records = csv.reader(
        read_data_lines(Store(spark, output)["sales_by_store"], "csv")
    )
    assert header == summary_df.columns
    assert sorted(records) == [
        ["" if v is None else str(v) for v in row] for row in rows(summary_df)
    ]
    assert records[-1] == ["8", "", "0", "0.00"]


def test_export_contains_current_rows_without_duplicates(
    spark, untidy, output, tmp_path
):
    for _ in range(2):
        summary_df = reports.sales_by_store(spark, untidy, output)
    exports.export_table(spark, f"{output}/sales_by_store", str(tmp_path / "plain"))
    exported_df = spark.read.csv(
        str(tmp_path / "plain"), summary_df.schema, header=True, escape='"'
    )
    assert rows(exported_df) == rows(summary_df)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_table(spark, f"{output}/sales_by_store", str(tmp_path / "plain"))


def test_outbox_contains_one_email_per_campaign_row(spark, untidy, output):
    emails_df = mailing.campaign_email_render(spark, untidy, output)
    query = """SELECT customer_id, row_number() OVER (PARTITION BY customer_id)::INT AS variant_no
        FROM campaign"""
    assert_matches_sql(
        emails_df.select("customer_id", "variant_no"),
        untidy,
        campaign_sql.with_campaign_ctes(query),
    )
    outbox = [
        json.loads(line)
        for line in read_data_lines(Store(spark, output)["outbox"], "json")
    ]
    assert len({email["message_id"] for email in outbox}) == emails_df.count() > 0


def test_emails_escape_html_and_omit_null_fields(spark):
    row = dict.fromkeys(CAMPAIGN.columns) | {
        "customer_id": 1,
        "cat_1": "Noir",
        "cat_1_reco_1": "<b>Fog</b> & Rain",
        "cat_2": "Heist",
        "actor": "Al O'Bo",
        "actor_reco_1": "Vault",
        "insights_cat_1": "One.",
        "insights_cat_2": "Two.",
        "insights_actor": "Three.",
    }
    email = mailing.render_emails(
        spark.createDataFrame([row], CAMPAIGN.schema), "A&B"
    ).first()
    assert email.subject == "A&B: more Noir and Al O'Bo, picked for you"
    assert email.text_body == (
        "Your films at A&B\n\nNoir\nOne.\n  * <b>Fog</b> & Rain\n\nHeist\nTwo.\n\n"
        "Al O'Bo\nThree.\n  * Vault\n\nSee you soon,\nthe A&B team\n"
    )
    assert email.html_body.count("<li>") == 2
    assert "<b>" not in email.html_body and "A&B" not in email.html_body
    assert "<li><b>Fog</b> & Rain</li>" in unescape(email.html_body)


def test_cli_forwards_options_and_writes_query_results(spark, untidy, output):
    argv = [
        "top_categories",
        "--input",
        untidy,
        "--output",
        output,
        "--dialect",
        "tsql",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    expected_sql = campaign_sql.with_campaign_ctes(
        campaign_sql.STAGE_QUERIES["top_categories"], tsql=True
    )
    assert_matches_sql(
        Store(spark, output)["top_categories"].read(), untidy, expected_sql
    )


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)
