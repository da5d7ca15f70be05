"""Redact personal data (PII) and the terms that disclose it, using only DataFrame operations.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough, since a name that only ever appears next to one address still reveals it. Following
Sánchez and Batet ("C-sanitized", 2016), the disclosure risk of a term t for an entity c is PMI(c; t) / IC(c):
the fraction of the entity's information content that the term reveals, estimated from the whole corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.values import evaluate_once
from branchvoice.llm import spans
from branchvoice.llm.selection import row_key
from branchvoice.llm.storing import compact_partitions
from branchvoice.operators.partitioning import join_lookup
from branchvoice.sources import scratch

ENTITY_KINDS = ("email", "ip", "card", "phone")
REMOVED, GENERALISED = "removed", "generalised"

# Possessive quantifiers and lookbehinds avoid quadratic time and stack overflows on long runs. Matches are unaffected.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
CAPITALISED_PATTERN = r"^[\p{Lu}\p{Lt}][\p{L}\p{M}]+$"
TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure risk thresholds for generalising a term to its initial or removing it. 1 means certain disclosure.

    A term is a candidate for an entity if it occurs within ``context_chars`` code points of it in any document. Its
    risk is then estimated from document-level co-occurrence. Any word that occurs only once would score as certain
    disclosure, so the risk is scaled down proportionally when the pair co-occurs in fewer than ``min_texts`` distinct
    texts. A capitalised word within ``name_words`` words of the entity is treated as a likely name, which adds a
    pseudocount of ``name_prior`` texts.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    context_chars: int = 200
    min_texts: int = 2
    name_words: int = 3
    name_prior: float = 0.9


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``docs`` with redacted text and a spans column listing what was replaced in the original text.

    Entities become placeholders such as ``[EMAIL]``. A term that discloses an entity becomes ``K*`` or ``[REMOVED]``
    throughout every document containing that entity. Texts with no entities, including null and empty ones, pass
    through unchanged and without a shuffle. All rows are returned and counted as documents, including duplicates and
    rows with null ids. Other columns are preserved, but an existing spans column is overwritten.
    """
    entity_spans = find_entities(F.col("text"))
    annotated = docs.select(
        row_key("text").alias("row"),
        F.struct("*").alias("document"),
        entity_spans.alias("entities"),
    )
    pii_docs = scratch.stored(annotated.filter(F.size("entities") > 0))
    disclosing_spans = _find_disclosing_spans(
        pii_docs, _find_disclosing_terms(docs, pii_docs, policy), policy
    )

    all_spans = _sort_spans(
        F.concat("entities", F.coalesce("clues", spans.empty_spans()))
    )
    docs_with_spans = pii_docs.join(disclosing_spans, "row", "left").select(
        "document", all_spans.alias("spans")
    )
    redacted_text = spans.replace(
        F.col("document.text"), F.col("spans"), lambda span, _: _build_replacement(span)
    )
    sanitised = (
        F.col("document")
        .withField("text", redacted_text)
        .withField("spans", F.col("spans"))
    )
    clean_docs = docs.filter(F.size(entity_spans) == 0).withColumn(
        "spans", spans.empty_spans()
    )
    return docs_with_spans.select(F.inline(F.array(sanitised))).union(clean_docs)


def find_entities(text: Column) -> Column:
    """Return the entity spans that pass validation, sorted by start and kind. Spans of different kinds may overlap."""

    def find_matches(kind: str, pattern: str, prefilter: Column) -> Column:
        return F.when(prefilter, spans.find_spans(text, pattern, kind)).otherwise(
            spans.empty_spans()
        )

    def find_all_kinds(has_digit: Column) -> Column:
        return F.concat(
            find_matches("email", EMAIL_PATTERN, text.contains("@")),
            F.filter(find_matches("ip", IP_PATTERN, has_digit), _is_valid_ipv4),
            F.filter(
                find_matches("card", CARD_PATTERN, has_digit),
                lambda span: evaluate_once(_extract_digits(span), _is_card_number),
            ),
            F.filter(
                find_matches("phone", PHONE_PATTERN, has_digit),
                lambda span: F.length(_extract_digits(span)).between(10, 15),
            ),
        )

    return _sort_spans(evaluate_once(text.rlike("[0-9]"), find_all_kinds))


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return row, term and share (the term's maximum risk over the row's entities) for terms that reach a threshold."""
    entity_keys = F.array_distinct(F.transform("entities", _entity_key))
    term_keys = _term_keys(F.col("document.text"))
    # A word attached directly to an entity only becomes a separate term once the entity is masked.
    attached_terms = F.array_except(_term_keys(_mask_entities()), F.col("terms")).alias(
        "attached"
    )
    doc_keys = pii_docs.withColumn("terms", term_keys).select(
        "row", entity_keys.alias("entity_keys"), "terms", attached_terms
    )
    doc_keys = scratch.stored(doc_keys)
    entity_counts = compact_partitions(
        _count_document_frequencies(doc_keys.select("entity_keys"), "entity")
    )
    term_counts = _count_document_frequencies(
        docs.select(_term_keys(F.col("text"))).union(doc_keys.select("attached")),
        "term",
    )
    information_content = F.log(docs.count() / F.col("entity_docs"))
    threshold = min(policy.generalise_at, policy.remove_at)

    def estimate_risk(joint_count: Column, distinct_texts: Column) -> Column:
        raw_risk = F.try_divide(
            information_content + F.log(joint_count / F.col("term_docs")),
            information_content,
        )
        support = distinct_texts + policy.name_prior * F.col("name_like")
        return raw_risk * F.when(
            support < policy.min_texts, support / policy.min_texts
        ).otherwise(1.0)

    context_terms = _extract_context_terms(pii_docs, policy)
    context_pairs = compact_partitions(
        context_terms.groupBy("entity", "term").agg(
            F.max("name_like").alias("name_like")
        )
    )
    pair_stats = join_lookup(
        context_pairs, entity_counts, ["entity"], "inner", ["term"]
    )
    pair_stats = join_lookup(
        pair_stats, term_counts, ["term"], "inner", ["entity"], keys_from=context_pairs
    )
    # Prune pairs that would stay below the threshold even if the rarer of the two always co-occurred with the other.
    max_joint_count = F.least("entity_docs", "term_docs")
    candidates = compact_partitions(
        pair_stats.filter(estimate_risk(max_joint_count, max_joint_count) >= threshold)
    )

    cooccurrences = compact_partitions(_find_cooccurrences(doc_keys, candidates))
    risk = estimate_risk(F.count("*"), F.count_distinct("row.content")).alias("share")
    pair_risks = (
        cooccurrences.groupBy(*candidates.columns)
        .agg(risk)
        .select("entity", "term", "share")
    )
    risky_pairs = compact_partitions(pair_risks.filter(F.col("share") >= threshold))
    disclosures = join_lookup(
        cooccurrences, risky_pairs, ["entity", "term"], "inner", ["row"]
    )
    return disclosures.groupBy("row", "term").agg(F.max("share").alias("share"))


def _find_cooccurrences(doc_keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join ``pairs`` to the row key of each document that contains both the entity and the term, at any distance."""
    terms = doc_keys.select(
        "row", F.explode(F.concat("terms", "attached")).alias("term")
    )
    entities = doc_keys.select("row", F.explode("entity_keys").alias("entity"))
    return join_lookup(terms, pairs, ["term"], "inner", ["row"]).join(
        entities, ["row", "entity"], "left_semi"
    )


def _extract_context_terms(pii_docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return entity, term and name_like (1 or 0) for terms entirely within ``context_chars`` of an entity."""
    radius = policy.context_chars

    def find_nearby_names(slice_text, entity: Column) -> Column:
        before = F.reverse(
            F.split(
                slice_text(
                    F.greatest(entity["start"] - radius, F.lit(0)), entity["end"]
                ),
                TERM_SEPARATOR_PATTERN,
            )
        )
        after = F.split(
            slice_text(entity["end"], entity["end"] + radius + 2),
            TERM_SEPARATOR_PATTERN,
        )
        # Both arrays start inside the masked entity, so their first element is empty.
        neighbours = F.concat(
            F.slice(before, 2, policy.name_words), F.slice(after, 2, policy.name_words)
        )
        return F.filter(neighbours, lambda term: term.rlike(CAPITALISED_PATTERN))

    def build_pairs(terms: Column, entity_key: Column, names: Column) -> Column:
        return F.transform(
            terms,
            lambda term: F.array(
                entity_key, _term_key(term), F.array_contains(names, term).cast("long")
            ),
        )

    def extract_pairs(slice_text, entity: Column) -> Column:
        # The slice has one extra code point on each side, so its first and last parts are empty or out of range.
        context = slice_text(
            F.greatest(entity["start"] - radius, F.lit(0)), entity["end"] + radius + 2
        )
        terms = evaluate_once(
            F.split(context, TERM_SEPARATOR_PATTERN),
            lambda parts: F.slice(parts, 2, F.size(parts) - 2),
        )
        nearby_names = find_nearby_names(slice_text, entity)
        return evaluate_once(
            _entity_key(entity),
            lambda key: evaluate_once(
                nearby_names, lambda names: build_pairs(terms, key, names)
            ),
        )

    padded_text = F.concat(F.lit(" "), _mask_entities(), F.lit(" "))
    all_pairs = spans.with_text_slicer(
        padded_text,
        lambda slice_text: F.flatten(
            F.transform("entities", lambda entity: extract_pairs(slice_text, entity))
        ),
    )
    distinct_pairs = evaluate_once(
        F.sort_array(all_pairs),
        lambda arr: F.filter(arr, lambda pair, i: ~pair.eqNullSafe(F.get(arr, i - 1))),
    )
    pairs = pii_docs.select(F.explode(distinct_pairs).alias("pair"))
    return pairs.select(
        *(
            F.col("pair")[i].alias(name)
            for i, name in enumerate(["entity", "term", "name_like"])
        )
    )


def _find_disclosing_spans(
    pii_docs: DataFrame, disclosing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return row and clues, an array with the span of every occurrence of that row's ``disclosing_terms``."""
    disclosing_terms = compact_partitions(disclosing_terms)
    affected_docs = pii_docs.join(disclosing_terms, "row", "left_semi")
    terms = affected_docs.select(
        "row", F.inline(spans.find_spans(_mask_entities(), TERM_PATTERN, "term"))
    )
    matches = terms.withColumn("term", _term_key(F.col("value"))).join(
        disclosing_terms, ["row", "term"]
    )
    kind = F.when(F.col("share") >= policy.remove_at, REMOVED).otherwise(GENERALISED)
    term_span = spans.span(F.col("start"), F.col("end"), kind, F.col("value"))
    return matches.groupBy("row").agg(F.collect_set(term_span).alias("clues"))


def _count_document_frequencies(distinct_keys: DataFrame, key_col: str) -> DataFrame:
    exploded = distinct_keys.toDF("keys").select(F.explode("keys").alias(key_col))
    return exploded.groupBy(key_col).agg(F.count("*").alias(f"{key_col}_docs"))


def _mask_entities() -> Column:
    return spans.replace(
        F.col("document.text"),
        F.col("entities"),
        lambda _, width: F.repeat(F.lit(" "), width),
    )


def _sort_spans(span_array: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(
            F.lit([*ENTITY_KINDS, REMOVED, GENERALISED]), span["kind"]
        )
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    return F.sort_array(F.transform(span_array, add_sort_key))["span"]


def _build_replacement(span: Column) -> Column:
    placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
    initial = F.regexp_extract(span["value"], r"^\p{L}(?=.)", 0)
    return F.when(span["kind"] == GENERALISED, F.concat(initial, F.lit("*"))).otherwise(
        placeholder
    )


def _entity_key(span: Column) -> Column:
    """Hash the normalised entity: digits only for card and phone numbers, lowercase for addresses."""
    normalised = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span)
    ).otherwise(F.lower(span["value"]))
    return F.xxhash64(span["kind"], normalised)


def _term_key(term: Column) -> Column:
    return F.xxhash64(F.lower(term))


def _term_keys(text: Column) -> Column:
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), _term_key)
    )


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _is_valid_ipv4(span: Column) -> Column:
    return F.forall(
        F.split(span["value"], r"\."), lambda octet: octet.try_cast("int") <= 255
    )


def _is_card_number(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        digit = F.substring(digits, -pos_from_right, 1).cast("int")
        return acc + F.when(pos_from_right % 2 == 1, digit).when(
            digit < 5, 2 * digit
        ).otherwise(2 * digit - 9)

    luhn_sum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(14, 19), luhn_sum % 10 == 0)
