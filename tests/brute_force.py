"""Brute-force reference implementations of the library's algorithms, in plain Python."""

import math
import struct
import unicodedata
from collections.abc import Mapping, Sequence

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def tokenize(text: str | None) -> list[str]:
    text = (text or "").lower()
    char_types = []
    for character in text:
        category = unicodedata.category(character)
        if category[0] == "L" or (category[0] == "M" and char_types[-1:] == ["letter"]):
            char_types.append("letter")
        else:
            char_types.append("digit" if category == "Nd" else "other")

    def is_token_char(i: int) -> bool:
        neighbor_types = (
            {char_types[i - 1], char_types[i + 1]} if 0 < i < len(text) - 1 else set()
        )
        is_connector = (neighbor_types == {"letter"} and text[i] in ".:'’") or (
            neighbor_types == {"digit"} and text[i] in ".,;'’"
        )
        return char_types[i] != "other" or text[i] == "_" or is_connector

    tokens = "".join(
        character if is_token_char(i) else " " for i, character in enumerate(text)
    ).split(" ")
    return [token for token in tokens if token.strip("_")]


def stored_length(num_tokens: int) -> int:
    if num_tokens <= 40:
        return num_tokens
    bits = f"{num_tokens - 24:b}"
    return 24 + int(bits[:4].ljust(len(bits), "0"), 2)


def _field_scores(
    field: str, value: object, offers: Sequence[Mapping], tokens_by_field: Mapping
) -> dict[str, float]:
    if field == "preco_medio":
        price_matches = (
            offer
            for offer in offers
            if value
            and offer[field]
            and struct.pack("f", value) == struct.pack("f", offer[field])
        )
        return {offer["id_product"]: 1.0 for offer in price_matches}
    non_empty_docs = {
        offer_id: tokens
        for offer_id, tokens in tokens_by_field[field].items()
        if tokens
    }
    mean_length = sum(map(len, non_empty_docs.values())) / max(len(non_empty_docs), 1)
    scores: dict[str, float] = {}
    for term in tokenize(value):
        matching_docs = {
            offer_id: tokens
            for offer_id, tokens in non_empty_docs.items()
            if term in tokens
        }
        idf = math.log(
            1
            + (len(non_empty_docs) - len(matching_docs) + 0.5)
            / (len(matching_docs) + 0.5)
        )
        for offer_id, tokens in matching_docs.items():
            tf = tokens.count(term)
            length = stored_length(len(tokens))
            scores[offer_id] = scores.get(offer_id, 0.0) + idf * 2.2 * tf / (
                tf + 1.2 * (0.25 + 0.75 * length / mean_length)
            )
    return scores


def _passes_category_filter(
    query_category: str | None, offer_category: str | None, category_filter: str
) -> bool:
    if category_filter == "none" or not query_category:
        return True
    return (
        query_category == offer_category
        if category_filter == "exact"
        else bool(set(tokenize(query_category)) & set(tokenize(offer_category)))
    )


def search(
    items: Sequence[Mapping],
    offers: Sequence[Mapping],
    weights: Mapping[str, float],
    k: int,
    category_filter: str = "none",
    min_fields: int = 1,
) -> list[tuple]:
    """Score all pairs and return each item's top ``k`` as ``(query_id, id_product, hit_rank, score, matched_fields)``."""
    text_fields = [field for field in weights if field != "preco_medio"]
    tokens_by_field = {
        field: {offer["id_product"]: tokenize(offer[field]) for offer in offers}
        for field in text_fields
    }
    hits = []
    for item in items:
        scores_by_field = {
            field: _field_scores(field, item[field], offers, tokens_by_field)
            for field in weights
        }
        candidates = []
        for offer in offers:
            offer_id = offer["id_product"]
            weighted_scores = [
                weights[field] * scores[offer_id]
                for field, scores in scores_by_field.items()
                if offer_id in scores
            ]
            if len(weighted_scores) >= min_fields and _passes_category_filter(
                item["categoria"], offer["categoria"], category_filter
            ):
                candidates.append(
                    (
                        -round(math.fsum(weighted_scores), 9),
                        offer_id,
                        len(weighted_scores),
                    )
                )
        for rank, (neg_score, offer_id, matched_fields) in enumerate(
            sorted(candidates)[:k], start=1
        ):
            hits.append((item["query_id"], offer_id, rank, -neg_score, matched_fields))
    return hits


def parse_csv(text: str, separator: str) -> list[list[str | None]]:
    """Parse a source CSV file character by character and return its records, header first."""
    records = []
    record = []
    unquoted = ""
    quoted = None
    characters = iter(text.removeprefix("\N{BYTE ORDER MARK}") + "\n")
    for character in characters:
        if character == '"' and quoted is None and not unquoted.strip(ASCII_WHITESPACE):
            quoted = ""
            while (quoted_char := next(characters)) != '"':
                if quoted_char == "\\":
                    escaped = next(characters)
                    quoted_char = escaped if escaped in '"\\' else quoted_char + escaped
                quoted += quoted_char
        elif character in (separator, "\n"):
            value = unquoted.strip(ASCII_WHITESPACE) if quoted is None else quoted
            is_blank_line = (
                character == "\n" and not record and quoted is None and not value
            )
            record.append(value or None)
            unquoted, quoted = "", None
            if character == "\n":
                records += [] if is_blank_line else [record]
                record = []
        else:
            unquoted += character
    return records


def components(edges: Sequence[tuple]) -> set[frozenset]:
    component_by_node: dict[object, frozenset] = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def assign(candidates: Sequence[tuple]) -> list[tuple]:
    """Greedily select one-to-one matches from ``(query_id, id_product, score)`` candidates, highest score first."""
    assigned_items = set()
    assigned_offers = set()
    assignments = []
    for item, offer, score in sorted(
        candidates, key=lambda pair: (-pair[2], pair[0], pair[1])
    ):
        if item not in assigned_items and offer not in assigned_offers:
            assigned_items.add(item)
            assigned_offers.add(offer)
            assignments.append((item, offer, score))
    return assignments
