from datetime import datetime

from rentlens.cli import main
from rentlens.sources.tables import Table, table_path
from tests.support import assert_same_rows, write_tables


def test_page_limit_is_first_page_reaching_new_listing_coverage_target(spark, tmp_path):
    listing_ids_by_page = {
        ("caba", 1, 9): ["old"],
        ("caba", 2, 1): [*map(str, range(18)), "old", "0"],
        ("caba", 2, 2): ["0", "18", None],
        ("caba", 2, 51): ["too deep"],
        ("caba", 3, 1): ["18"],
        ("caba", 3, 4): ["19"],
        ("lanus", 5, 1): ["0"],
        ("lanus", 6, 3): ["0"],
        ("moron", 1, 1): ["only run"],
    }
    cards = [
        dict(
            region=region,
            run_ts=datetime(2025, 9, day),
            page_no=page_no,
            id=listing_id,
            has_anchor=True,
        )
        for (region, day, page_no), listing_ids in listing_ids_by_page.items()
        for listing_id in listing_ids
    ]
    source_path = table_path(
        write_tables(tmp_path, listing_cards=cards), "listing_cards"
    )
    main(["plan-crawl", source_path, f"{tmp_path}/plan"])
    assert_same_rows(
        Table(spark, f"{tmp_path}/plan").read(),
        [
            ("caba", 1, 2, 18, 0.9, 2),
            ("caba", 2, 1, 1, 0.95, 2),
            ("caba", 4, 1, 1, 1.0, 2),
            ("lanus", 3, 1, 0, None, 50),
        ],
    )
