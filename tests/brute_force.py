"""Slow, single-machine reference implementations of steps that cannot be expressed in SQL."""

import csv
import io
import re
from datetime import datetime
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa

from rentlens import schemas
from rentlens.queries import cleaning_sql, extraction_sql, snapshots_sql
from rentlens.settings import CardLayout
from tests.support import create_arrow_table, run_sql, read_table_rows

_LAYOUT = CardLayout()


class _HtmlTreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(re.sub("\r\n?", "\n", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "h2", "ul", "div", "li") and self.open[-1].tag == "p":
            self.open.pop()
        if tag == self.open[-1].tag == "li":
            self.open.pop()
        element = SubElement(self.open[-1], tag, dict(attrs))
        if tag not in ("img", "br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                continue

    def handle_data(self, data):
        SubElement(self.open[-1], "#text").text = data


def _find_by_class(element: Element, css_class: str) -> list[Element]:
    return [
        node
        for node in element.iterfind(".//*")
        if css_class in node.get("class", "").split()
    ]


def _get_first_text(elements: list[Element]) -> str | None:
    return "".join(elements[0].itertext()) if elements else None


def _extract_field(card: Element, field: str, css_class: str) -> str | None:
    matches = _find_by_class(card, css_class)
    if matches and field in ("area_text", "bedrooms_text"):
        matches = next(
            parent for parent in card.iter() if matches[0] in parent
        ).findall(".//span")
    text = _get_first_text(matches)
    return text if field == "location_text" else text and text.strip()


def _extract_card_fields(card: Element) -> dict:
    default_classes = {
        field: css_class for field, (css_class,) in _LAYOUT.field_tokens().items()
    }
    card_classes = {
        css_class
        for node in card.iterfind(".//*")
        for css_class in node.get("class", "").split()
    }
    missing_fields = [
        field
        for field, css_class in default_classes.items()
        if css_class not in card_classes
    ]
    anchors = [anchor.attrib for anchor in card.iterfind(".//a")]
    link_attrs = anchors[0] if anchors else {}
    return {
        **{
            field: _extract_field(card, field, css_class)
            for field, css_class in default_classes.items()
        },
        "has_anchor": bool(anchors),
        "id": link_attrs.get(_LAYOUT.id_attribute),
        "href": link_attrs.get("href"),
        "readings": {
            (field, c): _extract_field(card, field, c)
            for field in missing_fields
            for c in card_classes
        },
    }


@cache
def cards(data_dir: str) -> list[dict]:
    """Extract the cards from all stored pages, each with its page's columns and scan outcome."""
    outcomes = run_sql(extraction_sql.SCAN_PAGES, data_dir).to_pylist()
    scans_by_page = {row["page_id"]: row for row in outcomes}
    card_rows = []
    for page in read_table_rows(data_dir, "search_pages"):
        matches = _find_by_class(
            _HtmlTreeParser(page.pop("html") or "").open[0], _LAYOUT.card
        )
        for position, card in enumerate(
            (div for div in matches if div.tag == "div"), 1
        ):
            card_metadata = {"card_id": len(card_rows), "card_pos": position}
            card_rows.append(
                {
                    **page,
                    **scans_by_page[page["page_id"]],
                    **card_metadata,
                    **_extract_card_fields(card),
                }
            )
    return card_rows


def snapshots(data_dir: str, stored_before: datetime = datetime.max) -> pa.Table:
    """Extract snapshot rows from the pages stored before the given timestamp."""
    all_pages = read_table_rows(data_dir, "search_pages")
    pages = [page for page in all_pages if page["stored_at"] < stored_before]
    scans = run_sql(
        extraction_sql.SCAN_PAGES,
        data_dir,
        search_pages=create_arrow_table(pages, schemas.SEARCH_PAGES),
    )
    valid_page_ids = {
        scan["page_id"] for scan in scans.to_pylist() if scan["outcome"] == "ok"
    }
    sql = f"""
        SELECT nullif(id, '') AS id, 'avisos.example' || href AS link,
            nullif(address, '') AS direccion, nullif(title, '') AS titulo,
            nullif(barrio, '') AS barrio, nullif(sub_barrio, '') AS sub_barrio, precio,
            nullif(currency, '') AS moneda, expensas, superficie, dormitorios, ambientes,
            run_ts AS fecha_scrape, region
        FROM listing_cards
        JOIN ({extraction_sql.SPLIT_LOCATION}) USING (card_id)
        JOIN ({extraction_sql.PARSE_CARD_NUMBERS}) USING (card_id)
        JOIN ({extraction_sql.PARSE_ROOMS}) USING (card_id)
        WHERE card_id IN (SELECT card_id FROM ({extraction_sql.FIRST_SEEN_CARDS}))
    """
    valid_page_cards = [
        card for card in cards(data_dir) if card["page_id"] in valid_page_ids
    ]
    return run_sql(
        sql,
        data_dir,
        listing_cards=create_arrow_table(valid_page_cards, schemas.LISTING_CARDS),
    )


def _cast_record(record: list[str]) -> dict:
    if len(record) != len(schemas.SNAPSHOT):
        raise ValueError("field_count")
    row = {
        name: text or None
        for name, text in zip(schemas.SNAPSHOT.names, record, strict=True)
    }
    field_parsers = {
        **dict.fromkeys(("precio", "expensas"), (r"\d{1,18}", int)),
        "superficie": (r"\d+(\.\d+)?", float),
        **dict.fromkeys(("dormitorios", "ambientes"), (r"\d{1,18}", int)),
        "fecha_scrape": (
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?",
            datetime.fromisoformat,
        ),
    }
    for name, (pattern, convert) in field_parsers.items():
        if row[name] is not None or name == "fecha_scrape":
            try:
                row[name] = convert(re.fullmatch(pattern, row[name], re.ASCII)[0])
            except (TypeError, ValueError):
                raise ValueError(f"bad_{name}") from None
    return row


def parse_snapshot_files(data_dir: str) -> tuple[pa.Table, list[tuple[str, str, str]]]:
    """Return the valid snapshot records, plus (region, outcome, file name) for every record."""
    valid_rows, outcomes = [], []
    for file in read_table_rows(data_dir, "snapshot_files"):
        name_match = re.fullmatch(
            r"datos_scrape_(.+)\d{8}_\d{6}\.csv", file["file_name"]
        )
        records = list(
            filter(None, csv.reader(io.StringIO(file["content"], newline="")))
        )
        for record in records[1:] if name_match else ():
            try:
                valid_rows.append({**_cast_record(record), "region": name_match[1]})
                outcomes.append((name_match[1], "good", name_match[0]))
            except ValueError as error:
                outcomes.append((name_match[1], str(error), name_match[0]))
    return create_arrow_table(valid_rows, schemas.REGIONAL_SNAPSHOT), outcomes


def compute_raw_listings(data_dir: str, snapshot_rows: pa.Table) -> pa.Table:
    return run_sql(snapshots_sql.LOAD_RAW_TABLE, data_dir, snapshot_rows=snapshot_rows)


def compute_clean_listings(data_dir: str, raw_listings: pa.Table) -> pa.Table:
    return run_sql(cleaning_sql.CLEAN_LISTINGS, data_dir, raw_listings=raw_listings)
