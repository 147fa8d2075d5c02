"""Finding and masking personal data, with built-in expressions only and no shuffle.

A pattern proposes spans, a validator such as a checksum confirms them, and the words on either side
raise or lower the score. Offsets count code points from zero, and the end is exclusive.

The patterns are possessive and start only where a leftmost match can, so a text of any length is
searched in linear time and constant stack.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.columns import bind_once, named, prefix_scan, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Texts are cut into blocks of this many characters so that a far offset is found without a scan.
_BLOCK_CHARS = 512


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checksum(digits: Column, weigh: Callable[[Column, Column], Column]) -> Column:
    weighted = F.transform(
        F.split(digits, ""), lambda digit, i: weigh(digit.cast("int"), i)
    )
    return F.aggregate(weighted, F.lit(0), lambda total, term: total + term)


def passes_luhn(value: Column) -> Column:
    """Whether the value holds 12 to 19 digits whose Luhn sum ends in zero."""

    def weigh(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return bind_once(
        F.reverse(_extract_digits(value)),
        lambda digits: F.when(
            F.length(digits).between(12, 19), _checksum(digits, weigh) % 10 == 0
        ).otherwise(False),
    )


def passes_mod_97(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 mod 97."""

    def shift_in(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def check(compact: Column) -> Column:
        rotated = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))
        remainder = F.aggregate(F.split(rotated, ""), F.lit(0), shift_in)
        return F.length(compact).between(15, 34) & (remainder == 1)

    return bind_once(F.replace(value, F.lit(" ")), check)


def _is_valid_routing_checksum(value: Column) -> Column:
    weights = F.array(F.lit(3), F.lit(7), F.lit(1))
    return _checksum(value, lambda digit, place: digit * weights[place % 3]) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` is tried only on texts that hold ``trigger``. A match that ``confirm`` accepts
    starts at ``score``, which nearby ``supporting`` and ``opposing`` words then move. A ``certain``
    kind is reported whatever its score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|sku"
    trigger: str = "[0-9]"
    certain: bool = False


_CARD_CONTEXT_WORDS = (
    "card|credit|debit|visa|mastercard|amex|cvv|carte|tarjeta|kreditkarte"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        score=0.8,
        supporting="email|mail|mailto|contact|correo|courriel",
        opposing="ssh|git|npm",
        trigger="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        score=0.6,
        supporting="ip|address|host|server|client|login",
        opposing="version|release|section|build",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        passes_luhn,
        0.7,
        supporting=_CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        passes_mod_97,
        score=0.8,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.4,
        supporting="ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        _is_valid_routing_checksum,
        0.3,
        supporting="routing|aba|bank",
    ),
    # The loose patterns above run on into a neighbouring number and then fail. These two do not.
    Recognizer(
        "embedded_card",
        r"(?<![0-9.])[2-6][0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        passes_luhn,
        score=0.6,
        supporting=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|(?<![0-9-])[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])",
        lambda value: F.lit(True),
        score=0.5,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
)


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first, last = ((offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
    nearby = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substr(nearby, start % _BLOCK_CHARS + 1, end - start)


def _score_match(
    recognizer: Recognizer, blocks: Column, start: Column, end: Column
) -> Column:
    before = _substring_from_blocks(
        blocks, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
    )
    context = F.concat_ws(
        " ", before, _substring_from_blocks(blocks, end, end + CONTEXT_CHARS)
    )

    def mentions(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    evidence = mentions(recognizer.supporting) - mentions(recognizer.opposing)
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 2)
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))


def _apply_if_nonempty(items: Column, body: Callable[[Column], Column]) -> Column:
    return bind_once(
        items, lambda held: F.when(F.size(held) > 0, body(held)).otherwise(F.array())
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """The gaps between matches give the offsets, by which the context is then cut from the text."""

    def locate(matches: Column, gaps: Column) -> Column:
        def place(end: Column, i: Column) -> Column:
            found = F.struct(
                (end - F.length(matches[i])).alias("start"), end.alias("end")
            )
            return F.when(recognizer.confirm(matches[i]), found)

        steps = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.filter(
            F.transform(prefix_scan(steps, operator.add), place), F.isnotnull
        )

    def span(place: Column, blocks: Column) -> Column:
        return F.struct(
            place["start"].alias("start"),
            F.lit(rank).alias("rank"),
            place["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            _score_match(recognizer, blocks, place["start"], place["end"]).alias(
                "score"
            ),
            F.lit(recognizer.certain).alias("certain"),
        )

    confirmed = _apply_if_nonempty(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: bind_once(
            F.split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        ),
    )
    return _apply_if_nonempty(
        confirmed,
        lambda places: bind_once(
            _blocks(text),
            lambda blocks: F.transform(places, lambda place: span(place, blocks)),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """How far the first 0, 1, 2, ... of the sorted spans reach."""
    ends = F.transform(spans, lambda span: span["end"])
    return prefix_scan(F.concat(F.array(F.lit(0)), ends), F.greatest)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """An array of ``(kind, start, end, score)``, by start and then in the recognizers' order.

    Matches of one kind are leftmost and never overlap, and one that is not confirmed is not retried
    in part. Context is the ``CONTEXT_CHARS`` on each side, other matches included. A span whose
    kind is not certain must reach ``min_score`` and must not lie inside an earlier span.
    """
    by_trigger = []
    for trigger, group in groupby(
        enumerate(recognizers), lambda ranked: ranked[1].trigger
    ):
        found = F.concat(
            *(
                _find_validated_spans(text, recognizer, rank)
                for rank, recognizer in group
            )
        )
        by_trigger.append(F.when(text.rlike(trigger), found).otherwise(F.array()))
    likely = F.filter(
        F.concat(*by_trigger),
        lambda span: span["certain"] | (span["score"] >= min_score),
    )

    def outermost(spans: Column) -> Column:
        return bind_once(
            _running_max_end(spans),
            lambda covered: F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > covered[i])
            ),
        )

    return F.transform(
        bind_once(F.sort_array(likely), outermost),
        lambda span: F.struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with a tag such as ``[EMAIL]`` for each span; overlapping spans share one."""

    def rebuild(found: Column, covered: Column, blocks: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            opens = span["start"] >= covered[i]
            return F.when(
                opens,
                F.concat(
                    _substring_from_blocks(blocks, covered[i], span["start"]), tag
                ),
            )

        rest = F.substr(text, F.element_at(covered, -1) + 1)
        return F.concat(F.array_join(F.transform(found, piece), ""), rest)

    cut = _blocks(text)
    return bind_once(
        spans,
        lambda found: F.when(F.size(found) == 0, text).otherwise(
            bind_once(
                _running_max_end(found),
                lambda covered: bind_once(cut, lambda b: rebuild(found, covered, b)),
            )
        ),
    )


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``, as ``spans_in`` gives them.

    Each row is judged alone, so repeated rows stay, other columns may be null and an empty table
    stays empty. A null or empty text has no spans; a long one is searched to its end.
    """
    return docs.withColumn(
        "spans", find_pii_spans(text_or_empty(text_col), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace personal data in the text by tags. Every row stays, and a null text stays null."""
    spans = find_pii_spans(text_or_empty(text_col), recognizers, min_score)
    return docs.withColumn(text_col, mask_spans(named(text_col), spans))
