"""Pattern-based detection of personally identifiable information (PII) using built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.llm import spans


def _always_valid(_value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Detector:
    """Detects one ``kind`` of identifier as the matches of the Java regex ``pattern`` that pass ``is_valid``.

    Invalid matches are dropped, and their text is not rescanned. ``canonical`` normalises different formats of the
    same identifier. ``clue`` is a cheap prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = _always_valid
    canonical: Callable[[Column], Column] = F.lower

    def find(self, text: Column, rank: int) -> Column:
        """Return this detector's spans in ``text``, tagged with ``rank`` to break ties between equal starts."""

        def to_span(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(self.kind).alias("kind"),
                F.concat(F.lit(f"{self.kind}:"), self.canonical(match["value"])).alias(
                    "entity"
                ),
            )

        valid_matches = F.filter(
            spans.find(text, self.pattern), lambda match: self.is_valid(match["value"])
        )
        return F.when(
            text.rlike(self.clue), F.transform(valid_matches, to_span)
        ).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Email addresses, IPv4 addresses, payment cards and international phone numbers. The lookbehinds and possessive
# quantifiers do not affect the matches: they keep the search linear and avoid JVM stack overflows on very long runs.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", r"\d", _is_ipv4_address),
    Detector("card", r"\d(?:[ -]?\d)++", r"\d", _is_card_number, _extract_digits),
    Detector("phone", r"\+\d[ ().\d-]+\d", r"\+", _is_phone_number, _extract_digits),
)


def find_identifiers(
    text: Column, detectors: Sequence[Detector] = PII_DETECTORS
) -> Column:
    """Return the identifier spans with their ``kind`` and ``entity``, sorted by start and then by detector order.

    Detectors run independently, so spans of different kinds may overlap. A null text yields no spans.
    """

    def run_detectors(text_col: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(
                    detector.find(text_col, rank)
                    for rank, detector in enumerate(detectors)
                )
            )
        )

    return spans.bind_once(text, run_detectors)
