import logging
from datetime import datetime

import pytest

from rentlens.cli import main
from rentlens.plans.reporting import dashboard_table
from rentlens.sources.deliveries import unpack_deliveries
from rentlens.sources.tables import Table, load, table_path
from rentlens.streaming import crawl, listings
from tests import markup
from tests.support import assert_same_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data(tmp_path_factory) -> str:
    """Create a data directory with a single-listing search page for each of two regions."""
    listing = {
        "price_text": "$ 705.000",
        "currency": "$",
        "area_text": "50 m²",
        "href": "/1",
    }
    pages = [
        {
            "page_id": page_id,
            "url": markup.build_url(slug, 1),
            "html": markup.render_page(
                [{**listing, "id": str(page_id), "title": slug}]
            ),
            "status": 200,
            "run_ts": datetime(2025, 9, 1),
        }
        for page_id, slug in enumerate(["lanus", "san-isidro"])
    ]
    return write_tables(tmp_path_factory.mktemp("data"), search_pages=pages)


def test_pipeline_runs_end_to_end_from_pages_to_dashboard(
    spark, data, tmp_path, caplog
):
    pages_path = f"{data}/search_pages.parquet"
    output_dir = str(tmp_path)
    with caplog.at_level(logging.INFO, "rentlens"):
        main(
            [
                "extract",
                pages_path,
                output_dir,
                "--regions",
                "lanus",
                "--host",
                "site.example",
            ]
        )
        main(["load-raw", f"{output_dir}/snapshots", output_dir, "--csv"])
        main(["clean", f"{output_dir}/raw", f"{output_dir}/clean", "--rate", "705"])
        main(["dashboard", f"{output_dir}/clean", f"{output_dir}/dashboard"])
    assert "site.example/1" in caplog.text
    kpis_df = dashboard_table(spark, f"{output_dir}/dashboard", "kpis").filter(
        "geo_level = 'all'"
    )
    assert_same_rows(kpis_df.select("listings", "median_price_per_m2"), [(1, 20.0)])


def test_list_snapshots_includes_superseded_outputs(spark, data, tmp_path):
    for regions in (["lanus", "san_isidro"], ["lanus"]):
        main(
            [
                "extract",
                f"{data}/search_pages.parquet",
                str(tmp_path),
                "--regions",
                *regions,
            ]
        )
    main(["list-snapshots", f"{tmp_path}/snapshots", f"{tmp_path}/list"])
    snapshots_df = (
        Table(spark, f"{tmp_path}/list").read().select("region", "is_current")
    )
    assert_same_rows(
        snapshots_df, [("lanus", False), ("lanus", True), ("san_isidro", True)]
    )


def test_query_command_writes_result_table(spark, data, tmp_path):
    main(["query", data, str(tmp_path), "--name", "extract_cards"])
    assert Table(spark, str(tmp_path)).read().count() == 2


@pytest.mark.parametrize(
    ("command", "table", "kept"),
    [
        ("watch-new-ads", "search_pages", crawl.seen_ids),
        ("watch-early-stop", "listing_cards", crawl.run_statuses),
        ("watch-fetch-health", "search_pages", crawl.fetch_health),
        ("watch-deliveries", "snapshot_files", listings.cleaned_snapshots),
        ("watch-bargains", "snapshot_rows", listings.bargain_alerts),
        ("watch-prices", "snapshot_rows", listings.repriced_ads),
        ("watch-lines", "published_listings", listings.unit_lines),
    ],
)
def test_streaming_command_processes_available_input_and_stops(
    spark, sample_dir, tmp_path, command, table, kept
):
    input_df = load(spark, sample_dir, table)
    input_dir = f"{tmp_path}/inbox"
    if table == "snapshot_files":
        unpack_deliveries(input_df, input_dir)
    else:
        input_df.write.parquet(input_dir)
    baseline_args = ["--published", table_path(sample_dir, "published_listings")]
    main(
        [
            command,
            input_dir,
            str(tmp_path),
            *(baseline_args if command == "watch-bargains" else []),
        ]
    )
    assert not kept(spark, str(tmp_path)).isEmpty()
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("command", "options", "message"),
    [
        ("extract", ["--regions", "atlantis"], "unknown regions"),
        ("clean", [], "missing columns"),
    ],
)
def test_invalid_input_exits_with_error_message(
    data, tmp_path, command, options, message
):
    with pytest.raises(SystemExit, match=message):
        main([command, f"{data}/search_pages.parquet", str(tmp_path), *options])


@pytest.mark.parametrize("rate", ["0", "1,410", "nan"])
def test_rejects_invalid_exchange_rate(capsys, rate):
    with pytest.raises(SystemExit):
        main(["clean", "raw", "clean", "--rate", rate])
    assert "not a positive number" in capsys.readouterr().err
