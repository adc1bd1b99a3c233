"""Built-in regions and place rules for Buenos Aires, used when no rule tables are given."""

from collections.abc import Iterator

from rentlens.settings import (
    CAPITAL,
    AddressRule,
    ComunaRule,
    PlaceRule,
    Region,
    RuleBook,
)

# Crawled regions and their search URL slugs.
REGIONS = (
    Region("avellaneda", "avellaneda", dedup=False),
    Region("caba", "capital-federal"),
    Region("gral_san_martin", "general-san-martin"),
    Region("lanus", "lanus"),
    Region("lomas_de_zamora", "lomas-de-zamora"),
    Region("moron", "partido-de-moron"),
    Region("ramos_mejia", "ramos-mejia"),
    Region("san_isidro", "san-isidro"),
    Region("tres_de_febrero", "tres-de-febrero"),
    Region("vicente_lopez", "vicente-lopez"),
)

# Localities that the site lists as cities, keyed by the city used for reporting.
_LOCALITIES = {
    CAPITAL: (
        "Almagro",
        "Barrio Norte",
        "Belgrano",
        "Caballito",
        "Flores",
        "Nuñez",
        "Palermo",
        "Villa Devoto",
        "Villa Urquiza",
    ),
    "General San Martin": ("Jose Leon Suarez", "San Andres", "Villa Ballester"),
    "Moron": ("Castelar", "Haedo"),
    "San Isidro": (
        "Acassuso",
        "Beccar",
        "Boulogne",
        "Countries y Barrios Cerrados en San Isidro",
    ),
    "Tres de Febrero": ("Ciudadela",),
    "Vicente Lopez": (
        "Countries y Barrios Cerrados en Vicente Lopez",
        "Florida",
        "La Lucila",
        "Munro",
        "Olivos",
        "Villa Martelli",
    ),
}

# Canonical place names: (city pattern, neighborhood or None for any) -> (city, neighborhood).
_RENAMED_PLACES = {
    ("Almagro", "Almagro Norte"): (CAPITAL, "Almagro"),
    ("Buenos Aires", "Avellaneda"): ("Avellaneda", None),
    ("Buenos Aires", "San Isidro"): ("San Isidro", None),
    ("Centro", "Microcentro"): (CAPITAL, "Microcentro"),
    ("La Matanza", None): ("Ramos Mejia", "La Matanza"),
    ("Llavallol", None): ("Lomas de Zamora", "Llavallol"),
    ("Martinez", None): ("San Isidro", "Martinez"),
    ("Remedios De Escalada", None): ("Lanus", "Remedios De Escalada"),
    ("Wilde", None): ("Avellaneda", "Wilde"),
}

# Place rules that rewrite only one of the two columns.
_SINGLE_COLUMN_RULES = (
    ("city", "Centro", None, "set", CAPITAL),
    ("city", "Nunez", None, "set", CAPITAL),
    ("city", "Partido de %", None, "remove", "Partido de "),
    ("neighborhood", "Mart%nez", None, "set", "Martinez"),
)

# Neighborhoods of the capital's fifteen comunas.
_COMUNAS = {
    1: "Constitucion, Microcentro, Montserrat, Puerto Madero, Retiro, San Nicolas, San Telmo",
    2: "Recoleta",
    3: "Balvanera, San Cristobal",
    4: "Barracas, La Boca, Nueva Pompeya, Parque Patricios",
    5: "Almagro, Boedo",
    6: "Caballito",
    7: "Flores, Parque Chacabuco",
    8: "Villa Lugano, Villa Riachuelo, Villa Soldati",
    9: "Liniers, Mataderos, Parque Avellaneda",
    10: "Floresta, Monte Castro, Velez Sarsfield, Versalles, Villa Luro, Villa Real",
    11: "Villa del Parque, Villa Devoto, Villa General Mitre, Villa Santa Rita",
    12: "Coghlan, Saavedra, Villa Pueyrredon, Villa Urquiza",
    13: "Belgrano, Colegiales, Nunez",
    14: "Palermo",
    15: "Agronomia, Chacarita, La Paternal, Parque Chas, Villa Crespo, Villa Ortuzar",
}

# Downtown addresses manually mapped to their neighborhoods.
_ADDRESS_RULES = (
    AddressRule(1, "CORRIENTES 1800", "San Nicolas"),
    AddressRule(2, "J M MORENO 700", "Caballito"),
    AddressRule(3, "SARMIENTO 938", "San Nicolas"),
    AddressRule(4, "LARREA 1300", "Recoleta"),
    AddressRule(5, "LAVALLE 1500", "San Nicolas"),
    AddressRule(6, "CORRIENTES 745", "San Nicolas"),
)


def _place_rules() -> Iterator[tuple]:
    for (pattern, neighborhood_filter), (city, neighborhood) in _RENAMED_PLACES.items():
        yield "city", pattern, neighborhood_filter, "set", city
        yield "neighborhood", pattern, neighborhood_filter, "set", neighborhood
    for city, localities in _LOCALITIES.items():
        for locality in localities:
            yield "city", locality, None, "set", city
            yield "neighborhood", locality, None, "old_city", None
    yield from _SINGLE_COLUMN_RULES


def _comuna_rules() -> Iterator[tuple]:
    for number, neighborhoods in _COMUNAS.items():
        for neighborhood in neighborhoods.split(", "):
            yield neighborhood, f"Comuna {number}"


RULES = RuleBook(
    places=tuple(
        PlaceRule(number, *rule) for number, rule in enumerate(_place_rules(), 1)
    ),
    comunas=tuple(
        ComunaRule(number, *rule) for number, rule in enumerate(_comuna_rules(), 1)
    ),
    addresses=_ADDRESS_RULES,
)
