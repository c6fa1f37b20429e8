"""The four supported layouts for incoming CSV files."""

from collections.abc import Mapping
from dataclasses import dataclass

from shelfmatch.columns import SLOTS

# Source files number the six attribute slots from 3 to 8.
SOURCE_SLOT_NUMBERS = dict(zip(SLOTS, range(3, 9)))


@dataclass(frozen=True)
class Layout:
    """A CSV layout. ``headers`` maps each canonical column to its required header, matched case-insensitively."""

    name: str
    separator: str
    headers: Mapping[str, str]


TEXT_CORPUS = Layout(
    "text_corpus", ";", {"id_product": "id_product", "desc_product": "DESC_PRODUCT"}
)

TEXT_CATALOG = Layout("text_catalog", ";", {"sku": "EAN", "desc_product": "Nome"})

ATTRIBUTE_CORPUS = Layout(
    "attribute_corpus",
    ";",
    {
        "id_product": "ID_PRODUCT",
        "desc_product": "DESC_PRODUCT",
        "preco_medio": "PRECO MEDIO",
        "categoria": "CATEGORIA",
        "marca": "Marca",
        "cor": "Cor",
        **{slot: f"Atributo {number}" for slot, number in SOURCE_SLOT_NUMBERS.items()},
    },
)

ATTRIBUTE_CATALOG = Layout(
    "attribute_catalog",
    ",",
    {
        "sku": "SKU",
        "desc_product": "Nome",
        "preco_medio": "Preço",
        "categoria": "Categoria",
        "marca": "Marca",
        "cor": "Cor",
        **{slot: f"ATRIBUTO {number}" for slot, number in SOURCE_SLOT_NUMBERS.items()},
    },
)

OFFER_LAYOUTS = (TEXT_CORPUS, ATTRIBUTE_CORPUS)
CATALOG_LAYOUTS = (TEXT_CATALOG, ATTRIBUTE_CATALOG)
LAYOUTS = (*OFFER_LAYOUTS, *CATALOG_LAYOUTS)
