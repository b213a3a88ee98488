"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyfit.llm.words import Terms, to_list_array, mix64, split_terms, hash_windows

WORD, NUMBER, NAME, UNIT = range(4)

# English numbers that are written as one word.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, money and other measures. Recognized only after a number.
UNITS = """
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft
    foot feet yd yard yards mi mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years
    cent cents dollar dollars euro euros yen usd eur gbp
    percent degree degrees mph kph w kw watt watts v volt volts kb mb gb tb
"""

# Words that are capitalized at the start of a sentence and should not be classified as names.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate each every find for from how if in it of on
    that the then there this to what when where which who why with
"""

_LEXICON = split_terms(pa.array([NUMBER_WORDS, UNITS, SENTENCE_STARTERS]))
_LEXICON_KINDS = np.append(
    np.repeat([NUMBER, UNIT, WORD], np.diff(_LEXICON.bounds)), -1
).astype(np.int8)
_PLACEHOLDERS = mix64(np.arange(4))

WINDOW_SCHEMA = (
    "id bigint, window bigint, position bigint, start bigint, end bigint, n_terms bigint, "
    "terms array<bigint>, kinds array<tinyint>"
)


def classify_terms(terms: Terms) -> np.ndarray:
    """Classify each term as a plain ``WORD``, a ``NUMBER``, a ``NAME`` or a ``UNIT``."""
    lexicon_kinds = _LEXICON_KINDS[pd.Index(_LEXICON.hashes).get_indexer(terms.hashes)]
    is_number = terms.is_number | (lexicon_kinds == NUMBER)
    follows_number = np.append(False, is_number)
    follows_number[terms.bounds] = False
    kinds = np.zeros(len(lexicon_kinds), np.int8)
    kinds[terms.is_capitalised & (lexicon_kinds != WORD)] = NAME
    kinds[(lexicon_kinds == UNIT) & follows_number[:-1]] = UNIT
    kinds[is_number] = NUMBER
    return kinds


def extract_windows(
    ids: pa.Array,
    texts: pa.Array,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield ``WINDOW_SCHEMA`` batches of sliding term windows that pass ``hash_filter``, if given.

    Each window is hashed literally and, if it has placeholders, also as a template. The literal
    hash matches copies in which a change of case prevents names from being detected.
    """
    terms = split_terms(texts)
    kinds = classify_terms(terms)
    template = np.where(kinds == WORD, terms.hashes, _PLACEHOLDERS[kinds])
    for width in widths:
        for term_hashes in (terms.hashes, template):
            hashes = hash_windows(term_hashes, width)
            starts = (
                np.flatnonzero(hash_filter(hashes))
                if hash_filter
                else np.arange(len(hashes))
            )
            row_indices = np.searchsorted(terms.bounds, starts, side="right") - 1
            term_indices = starts[:, None] + np.arange(width)
            is_valid = starts + width <= terms.bounds[row_indices + 1]
            if term_hashes is template:
                # A window of mostly placeholders would match any numeric table or list of names.
                n_placeholders = (kinds[term_indices] != WORD).sum(axis=1)
                is_valid &= (n_placeholders > 0) & (4 * n_placeholders <= 3 * width)
            starts = starts[is_valid]
            row_indices = row_indices[is_valid]
            term_indices = term_indices[is_valid]
            yield pa.record_batch(
                {
                    "id": ids.take(row_indices),
                    "window": hashes[starts],
                    "position": starts - terms.bounds[row_indices],
                    "start": terms.starts[starts],
                    "end": terms.ends[starts + width - 1],
                    "n_terms": np.diff(terms.bounds)[row_indices],
                    "terms": to_list_array(terms.hashes[term_indices]),
                    "kinds": to_list_array(kinds[term_indices]),
                }
            )
