"""Canonical column names shared by offers and catalog items.

The names are Portuguese, as in the source files: ``preco_medio`` is the average price,
``categoria`` the category, ``marca`` the brand and ``cor`` the color. The six ``atributo``
slots are positional; what a slot means depends on the category (see the label map).
"""

SLOTS = tuple(f"atributo_{number}" for number in range(1, 7))

# Short categorical fields. Punctuation is stripped from them in both offers and catalog items.
NAME_FIELDS = ("categoria", "marca", "cor")

TEXT_FIELDS = ("desc_product", *NAME_FIELDS, *SLOTS)

# Product fields other than the description, in output column order.
DETAIL_FIELDS = ("preco_medio", *NAME_FIELDS, *SLOTS)

PRODUCT_FIELDS = ("desc_product", *DETAIL_FIELDS)
