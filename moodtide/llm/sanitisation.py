"""Redact PII and the terms that could re-identify it (based on Sánchez and Batet, 2016).

Masking an address achieves little if a rare name next to it occurs only with that address. Each identifier is a
protected entity c with information content -log p(c), of which a term t discloses log p(c, t) / (p(c) p(t)), their
pointwise mutual information. Probabilities are relative document frequencies over the whole corpus. This module uses
only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm import spans
from moodtide.llm.identifiers import PII_DETECTORS, Detector, find_identifiers
from moodtide.llm.rows import (
    sha256_key,
    look_up,
    broadcast_or_salted_join,
    repartition_for_compute,
    unpack_row,
    clean_utf8_text,
)
from moodtide.operators.joins import prefilter_by_join_key, lookup_join
from moodtide.sources.workspace import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def first_letters(term: Column) -> Column:
    """Generalise a term to its prefix, for use when no taxonomy is available: ``zurich`` becomes ``zu*``."""
    return F.concat(F.left(term, F.lit(2)), F.lit("*"))


@dataclass(frozen=True)
class Sanitiser:
    """Redacts entities found by ``detectors``, and terms disclosing more than ``max_disclosure`` of their information.

    Terms are lower-cased words. A revealing term is generalised with ``broader``, or removed if the generalisation is
    null or also discloses too much. This applies only to documents that contain the entity. Most identifiers occur in
    a single text, where any sufficiently rare word re-identifies them, whether or not it is a name. Raising
    ``min_texts`` keeps terms that co-occur with an entity in fewer distinct texts, which leaves the names next to
    such identifiers unredacted.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 1
    broader: Callable[[Column], Column] = first_letters

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Add ``findings`` (spans with a ``kind`` and a ``replacement``) and the ``sanitised`` text.

        Findings are sorted by start and then by detector; revealing words have the kind ``term``. An identifier
        is replaced by its kind, such as ``[EMAIL]``, and overlapping identifiers are merged first. Texts without
        identifiers are unchanged, including null and empty ones. Long texts are not truncated. Duplicate rows get
        identical results; each counts towards document frequencies, but they count as one text towards
        ``min_texts``. An entity that occurs in every document has no information to disclose. Other columns pass
        through, except that existing ``findings`` and ``sanitised`` columns are overwritten. Empty input gives
        empty output.
        """
        texts = docs.select(clean_utf8_text().alias("text"))
        pii_texts = materialize(self._holders(texts))
        term_findings = self._locate(
            pii_texts, materialize(self._revealing_terms(pii_texts, texts))
        )
        joined = look_up(docs, sha256_key(clean_utf8_text()), term_findings)

        def to_finding(span: Column) -> Column:
            return span.dropFields("entity").withField(
                "replacement", spans.placeholder(span)
            )

        text = F.make_valid_utf8("row.text")
        findings = F.concat(
            F.transform(find_identifiers(text, self.detectors), to_finding),
            F.coalesce("words", F.array()),
        )
        joined = joined.select(
            "row",
            F.transform(F.sort_array(findings), lambda f: f.dropFields("rank")).alias(
                "found"
            ),
        )
        sanitised = spans.replace(
            text, F.col("found"), lambda span: span["replacement"]
        )
        return unpack_row(joined, findings=F.col("found"), sanitised=sanitised)

    def _holders(self, texts: DataFrame) -> DataFrame:
        """Return each distinct ``text`` containing PII, with its ``identifiers``, ``key`` and number of ``copies``."""
        # Spark does not push a filter below a generator, so the explode stops the filter from re-running the patterns.
        detected = texts.withColumn(
            "identifiers",
            F.explode(F.array(find_identifiers(F.col("text"), self.detectors))),
        )
        grouped = detected.filter(F.size("identifiers") > 0).groupBy(
            "text", "identifiers"
        )
        return grouped.agg(F.count("*").alias("copies")).withColumn(
            "key", sha256_key("text")
        )

    def _terms(self) -> Column:
        """Explode ``text`` into one row per distinct term, including generalised terms."""
        words = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
        terms = F.transform(words, lambda word: F.lower(word))
        all_terms = spans.bind_once(
            terms,
            lambda base: F.array_union(
                base, F.transform(base, lambda term: self.broader(term))
            ),
        )
        return F.explode(all_terms).alias("term")

    def _with_entities(self, pii_texts: DataFrame) -> DataFrame:
        """Keep texts with entities found in at least ``min_texts`` texts, adding those ``entities`` and document counts.

        Entities that occur in exactly the same texts, such as those in a copied mailing list, have identical
        statistics. They share one id, which avoids a row for every entity-term combination in those texts.
        """
        mentions = pii_texts.select(
            "key",
            "copies",
            F.explode(F.array_distinct("identifiers.entity")).alias("entity"),
        )
        entity_stats = mentions.groupBy("entity").agg(
            F.count("*").alias("texts"),
            F.bit_xor(F.xxhash64("key")).alias("entity_id"),
            F.sum("copies").alias("entity_docs"),
        )
        frequent_mentions = broadcast_or_salted_join(
            mentions, entity_stats.filter(F.col("texts") >= self.min_texts), ["entity"]
        )
        entities_by_text = frequent_mentions.groupBy("key").agg(
            F.collect_set(F.struct("entity_id", "entity_docs")).alias("entities")
        )
        return broadcast_or_salted_join(pii_texts, entities_by_text, ["key"])

    def _revealing_terms(self, pii_texts: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the distinct (``key``, ``term``) pairs in which the term reveals one of that text's entities."""
        total_docs = float(texts.count())

        def exceeds_max_disclosure(cooccurrence_count: Column) -> Column:
            information_content = F.log(total_docs / F.col("entity_docs"))
            pmi = information_content + F.log(cooccurrence_count / F.col("term_docs"))
            return pmi > self.max_disclosure * information_content

        text_terms = repartition_for_compute(
            self._with_entities(pii_texts), "key"
        ).select("key", "copies", "entities", self._terms())
        candidates = materialize(
            text_terms.groupBy("term")
            .count()
            .filter(F.col("count") >= self.min_texts)
            .select("term")
        )
        corpus_terms = prefilter_by_join_key(
            texts.select(self._terms()), candidates, ["term"]
        )
        doc_frequencies = materialize(
            corpus_terms.groupBy("term").agg(F.count("*").alias("term_docs"))
        )

        pairs = lookup_join(text_terms, doc_frequencies, ["term"])
        pairs = pairs.select("key", "copies", "term", "term_docs", F.inline("entities"))
        pairs = materialize(
            pairs.filter(exceeds_max_disclosure(F.least("entity_docs", "term_docs")))
        )
        cooccurrences = pairs.groupBy(
            "entity_id", "entity_docs", "term", "term_docs"
        ).agg(F.count("*").alias("texts"), F.sum("copies").alias("docs"))
        revealing_pairs = cooccurrences.filter(
            (F.col("texts") >= self.min_texts) & exceeds_max_disclosure(F.col("docs"))
        )
        matched = broadcast_or_salted_join(
            pairs,
            revealing_pairs.select("entity_id", "term"),
            ["entity_id", "term"],
            "left_semi",
        )
        return matched.select("key", "term").distinct()

    def _locate(self, pii_texts: DataFrame, revealing_terms: DataFrame) -> DataFrame:
        """For each text ``key``, collect findings for the revealing ``words`` that are not part of an identifier."""
        masked_text = spans.replace(
            F.col("text"),
            F.col("identifiers"),
            lambda span: F.repeat(F.lit(" "), span["end"] - span["start"]),
        )
        affected_texts = repartition_for_compute(pii_texts, "key").join(
            revealing_terms.select("key").distinct(), "key", "left_semi"
        )
        words = affected_texts.select(
            "key",
            F.inline(
                spans.bind_once(
                    masked_text, lambda text: spans.find(text, _WORD_PATTERN)
                )
            ),
        )
        words = lookup_join(
            words.withColumn("term", F.lower("value")),
            revealing_terms,
            ["key", "term"],
            "left_semi",
        )

        unsafe_generalisations = revealing_terms.select(
            "key",
            F.col("term").alias("broader"),
            F.lit(REDACTION_PLACEHOLDER).alias("removal"),
        )
        words = words.withColumn("broader", self.broader(F.col("term")))
        words = lookup_join(words, unsafe_generalisations, ["key", "broader"], "left")
        finding = F.struct(
            "start",
            F.lit(len(self.detectors)).alias("rank"),
            "end",
            F.lit(TERM_KIND).alias("kind"),
            F.coalesce("removal", "broader", F.lit(REDACTION_PLACEHOLDER)).alias(
                "replacement"
            ),
        )
        return words.groupBy("key").agg(F.collect_list(finding).alias("words"))
