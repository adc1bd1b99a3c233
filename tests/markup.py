"""Render synthetic search pages using the site's HTML markup."""

from collections.abc import Iterable, Mapping
from html import escape

from rentlens.settings import CardLayout

LOCATION_PREFIX = "Departamento en Alquiler en "
_LAYOUT = CardLayout()


def build_url(slug: str, page_no: object) -> str:
    search_path = f"departamento-alquiler-localidad-{slug}-orden-masnuevos"
    return f"https://host.example/{search_path}-pagina-{page_no}"


def card(fields: Mapping) -> str:
    """Render a listing card with an HTML element for each non-null field."""
    escaped = {
        name: escape(value) for name, value in fields.items() if isinstance(value, str)
    }
    text_fields = (
        "address",
        "title",
        "location_text",
        "price_text",
        "currency",
        "expenses_text",
    )
    icon_classes = {
        "area_text": _LAYOUT.area_icon,
        "bedrooms_text": _LAYOUT.bedrooms_icon,
    }
    body = "".join(
        f'<p class="{getattr(_LAYOUT, n)}">{escaped[n]}</p>'
        for n in text_fields
        if n in escaped
    )
    for name in icon_classes.keys() & escaped.keys():
        body += f'<ul><li><i class="{icon_classes[name]}"></i><span>{escaped[name]}</span></ul>'
    if fields.get("has_anchor", True):
        attr_names = {"id": _LAYOUT.id_attribute, "href": "href"}
        anchor_attrs = "".join(
            f' {attr_names[n]}="{escaped[n]}"' for n in attr_names if n in escaped
        )
        body = f"<a{anchor_attrs}>{body}</a>"
    return f'<div class="{_LAYOUT.card}">{body}</div>'


def render_page(cards: Iterable[Mapping]) -> str:
    return f"<!DOCTYPE html><html><body>{''.join(map(card, cards))}</body></html>"
