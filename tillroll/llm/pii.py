"""Format-preserving pseudonymisation of PII, implemented as Spark expressions.

A regex finds candidates, a checksum or range check validates them, and a keyed Feistel network
permutes each within its format: a card number becomes another valid card number, and a date another
date. The mapping is one-to-one and consistent across documents, and needs no lookup table or
shuffle. Anyone with the key can reverse it.
"""

import datetime
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    element_at,
    flatten,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from tillroll.functions.once import expand_struct_once
from tillroll.llm.documents import let
from tillroll.llm.feistel import FeistelCipher

# A number must not be part of a word or a longer number. A date may be followed directly by a time.
NUMBER_START = r"(?=[0-9A-Z(+])(?<![A-Za-z0-9])(?<![0-9][.-])"
NUMBER_END = r"(?![A-SU-Za-z0-9]|T(?![0-9])|[.-][0-9])"
EMAIL_START = r"(?<![\p{L}0-9._%+-])"
EMAIL = r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"

GROUPED_CARD = r"[2-6]\d{3}(?:[ -]\d{4}){3}"
# A run of four-digit groups longer than one card number, up to sixteen cards per match. The last
# group must not be the start of a date or of a card number with a different grouping.
ROW_OF_GROUPS = rf"{GROUPED_CARD}(?:[ -]\d{{4}}){{1,60}}(?!/\d| \d{{6}}[ -]\d{{4}})"

# Country codes by IBAN length, used to find the end of an IBAN written in space-separated groups.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
GROUPED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Supported (regex, date format) pairs. An ambiguous date uses the first format that parses.
DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (rf"[1-9]\d? {MONTH} \d{{4}}", "d MMMM yyyy"),
    (rf"{MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    (rf"[1-9]\d? {SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
    (rf"{SHORT_MONTH} [1-9]\d?, \d{{4}}", "MMM d, yyyy"),
)
# The years 1900 to 2099 have 17 * 4297 days.
FIRST_DAY = datetime.date(1900, 1, 1)
DAY_RADICES = (17, 4297)


class PiiType(NamedTuple):
    """A PII type's regex and its pseudonymisation function, which returns null for invalid values."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def pseudonymise(
    docs: DataFrame,
    key: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Pseudonymise each row, returning the id, the new text, the replaced ``kinds`` in order and ``n_replaced``.

    ``kinds`` selects from :data:`PII_TYPES` and defaults to all types. Candidates that fail validation
    and all other text are left unchanged. Null text stays null, and null or empty text has no
    replacements. Texts are not truncated. Ids are passed through, so they may be null or duplicated.
    Other columns are ignored, and empty input produces no rows.

    Query plans and event logs expose a hash of ``key`` that can be used in its place, so protect them
    as you would the key.
    """
    rewritten = _replace_pii(
        col(text_col).cast("string"), FeistelCipher(key), kinds or list(PII_TYPES)
    )
    return docs.select(col(id_col).alias("id"), expand_struct_once(rewritten)).select(
        col("id").alias(id_col),
        col("text").alias(text_col),
        "kinds",
        size("kinds").alias("n_replaced"),
    )


def depseudonymise(
    text: Column, key: str, kinds: Sequence[str] | None = None
) -> Column:
    """Reverse :func:`pseudonymise` for pseudonyms that parse unambiguously.

    A day-first date with slashes, or a card number directly after another four-digit group, may be
    restored incorrectly. An abbreviated date may be restored as the same date in its full format.
    """
    return _replace_pii(
        text, FeistelCipher(key, inverse=True), kinds or list(PII_TYPES)
    )["text"]


def _replace_pii(
    text: Column, cipher: FeistelCipher, type_names: Sequence[str]
) -> Column:
    """Return a struct of the rewritten ``text`` and the ``kinds`` of the replaced values."""
    card_run_patterns = [ROW_OF_GROUPS] if "card" in type_names else []
    number_pattern = "|".join(
        [
            *card_run_patterns,
            *(PII_TYPES[name].pattern for name in type_names if name != "email"),
        ]
    )
    alternatives = [EMAIL_START + EMAIL] if "email" in type_names else []
    alternatives += (
        [f"{NUMBER_START}(?:{number_pattern}){NUMBER_END}"] if number_pattern else []
    )
    pattern = "|".join(alternatives)

    def pseudonymise_candidate(value: Column) -> Column:
        def build_match(name: str | None, pseudonym: Column) -> Column:
            return struct(
                lit(name).alias("kind"),
                value.alias("value"),
                pseudonym.alias("pseudonym"),
            )

        def match_type(name: str) -> Column:
            return when(
                value.rlike(f"^(?:{PII_TYPES[name].pattern})$"),
                build_match(name, PII_TYPES[name].pseudonym(value, cipher)),
            )

        return coalesce(*map(match_type, type_names), build_match(None, lit(None)))

    def get_replacements(matches: Column) -> Column:
        return transform(matches, lambda match: coalesce(match.pseudonym, match.value))

    def build_result(match_groups: Column) -> Column:
        gaps = when(size(match_groups) > 0, split(text, pattern)).otherwise(array(text))
        parts = zip_with(
            gaps,
            match_groups,
            lambda gap, matches: concat_ws("", gap, get_replacements(matches)),
        )
        kinds = F.filter(
            flatten(match_groups), lambda match: match.pseudonym.isNotNull()
        )["kind"]
        return struct(array_join(parts, "").alias("text"), kinds.alias("kinds"))

    candidates = regexp_extract_all(text, lit(pattern), 0)
    match_groups = transform(
        candidates,
        lambda candidate: transform(
            _split_card_candidates(candidate), pseudonymise_candidate
        ),
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike("[0-9@]"), let(match_groups, build_result)).otherwise(
        unchanged
    )


def _split_card_candidates(candidate: Column) -> Column:
    """Split a run of digit groups into valid card numbers and other text, so a preceding number cannot hide a card.

    Any other candidate is returned as a single-element array.
    """

    def split_next(segments: Column, _: Column) -> Column:
        remaining = element_at(segments, -1)
        card = regexp_extract(remaining, f"^{GROUPED_CARD}", 0)
        is_valid = let(
            _extract_alphanumeric(card),
            lambda digits: _append_luhn_digit(left(digits, lit(15))) == digits,
        )

        def split_after(length: Column) -> Column:
            return array(
                left(remaining, length),
                substring(remaining, length + 1, 1),
                substr(remaining, length + 2),
            )

        processed = F.slice(segments, 1, size(segments) - 1)
        return concat(
            processed, let(when(is_valid, F.length(card)).otherwise(4), split_after)
        )

    segments = array_remove(
        aggregate(split(candidate, "[ -]"), array(candidate), split_next), ""
    )
    return when(candidate.rlike(f"^{ROW_OF_GROUPS}$"), segments).otherwise(
        array(candidate)
    )


def _permute_within_classes(
    values: Column, classes: Sequence[range], cipher: FeistelCipher, tweak: Column
) -> Column:
    """Jointly permute an array of numbers, keeping each within its range in ``classes``, which must be ascending."""

    def get_class_stat(value: Column, stat_fn: Callable[[range], int]) -> Column:
        return coalesce(
            *(
                when(value < class_range.stop, stat_fn(class_range))
                for class_range in classes
            )
        )

    def permute(values: Column) -> Column:
        lower_bounds = transform(values, lambda value: get_class_stat(value, min))
        radices = transform(values, lambda value: get_class_stat(value, len))
        permuted = cipher.permute(
            zip_with(values, lower_bounds, lambda value, low: value - low),
            radices,
            tweak,
        )
        return zip_with(permuted, lower_bounds, lambda digit, low: digit + low)

    return let(values, permute)


def _permute_alphanumeric(
    chars: Column, cipher: FeistelCipher, tweak: Column
) -> Column:
    """Permute an uppercase alphanumeric string, mapping digits to digits and letters to letters."""
    permuted = _permute_within_classes(
        _to_base36_digits(chars), [range(10), range(10, 36)], cipher, tweak
    )
    return array_join(
        transform(permuted, lambda value: conv(value.cast("string"), 10, 36)), ""
    )


def _extract_alphanumeric(value: Column) -> Column:
    """Normalise a value to its ASCII digits and uppercased letters, discarding any formatting."""
    return upper(regexp_replace(value, "[^A-Za-z0-9]", ""))


def _to_base36_digits(chars: Column) -> Column:
    """Convert a string to an array of base-36 values: 0 to 9 for digits and 10 to 35 for letters."""
    return transform(
        regexp_extract_all(chars, lit("."), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )


def _rewrite_preserving_format(
    value: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite a value's alphanumeric characters, preserving its separators and case. Nulls propagate."""
    segments = regexp_extract_all(value, lit("[^A-Za-z0-9]*[A-Za-z0-9]"), 0)

    def replace_last_char(segment: Column, char: Column) -> Column:
        cased_char = when(segment.rlike("[a-z]"), lower(char)).otherwise(char)
        return concat(left(segment, F.length(segment) - 1), cased_char)

    def restore_format(chars: Column) -> Column:
        replaced = transform(
            segments,
            lambda segment, index: replace_last_char(
                segment, substring(chars, index + 1, 1)
            ),
        )
        suffix = regexp_extract(value, "[^A-Za-z0-9]*$", 0)
        return when(chars.isNotNull(), concat(array_join(replaced, ""), suffix))

    return let(let(_extract_alphanumeric(value), rewrite), restore_format)


def _append_luhn_digit(body: Column) -> Column:
    terms = transform(
        _to_base36_digits(reverse(body)),
        lambda digit, index: when(index % 2 == 1, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return concat(
        body,
        pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10)).cast("string"),
    )


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def rewrite(digits: Column) -> Column:
        network = substring(digits, 1, 1)
        account = substring(digits, 2, F.length(digits) - 2)
        body = concat(
            network,
            _permute_alphanumeric(account, cipher, concat(lit("card"), network)),
        )
        return when(
            _append_luhn_digit(concat(network, account)) == digits,
            let(body, _append_luhn_digit),
        )

    return _rewrite_preserving_format(value, rewrite)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the mod-97 check digits."""

    def build_iban(country: Column, account: Column) -> Column:
        remainder = aggregate(
            _to_base36_digits(concat(account, country, lit("00"))),
            lit(0),
            lambda acc, digit: (acc * when(digit < 10, 10).otherwise(100) + digit) % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    def rewrite(chars: Column) -> Column:
        country = substring(chars, 1, 2)
        account = substr(chars, lit(5))
        permuted = _permute_alphanumeric(account, cipher, concat(lit("iban"), country))
        return when(
            build_iban(country, account) == chars,
            let(permuted, lambda new_account: build_iban(country, new_account)),
        )

    return _rewrite_preserving_format(value, rewrite)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving the country code.

    The code is assumed to have two digits unless it is North America's optional leading 1.
    """

    def rewrite(digits: Column) -> Column:
        is_non_nanp = value.rlike(r"^\+[2-9]")
        country = left(digits, when(is_non_nanp, 2).otherwise(F.length(digits) - 10))
        tweak = concat_ws("", lit("phone"), when(is_non_nanp, country))
        return concat(
            country,
            _permute_alphanumeric(substr(digits, F.length(country) + 1), cipher, tweak),
        )

    return _rewrite_preserving_format(value, rewrite)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email address, preserving the domain, punctuation and non-ASCII letters.

    A local part with no ASCII letters or digits is treated as invalid.
    """
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    tweak = concat(lit("email"), lower(domain))
    permuted = _rewrite_preserving_format(
        local_part,
        lambda chars: when(chars != "", _permute_alphanumeric(chars, cipher, tweak)),
    )
    return concat(permuted, lit("@"), domain)


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.").cast("array<int>")
    permuted = _permute_within_classes(
        octets, [range(10), range(10, 100), range(100, 256)], cipher, lit("ip")
    )
    return when(
        array_max(octets) < 256, array_join(permuted.cast("array<string>"), ".")
    )


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Map an SSN to another valid SSN: no part is zero, and the area is neither 666 nor above 899."""
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid,
        let(cipher.permute(digits, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Map a date from 1900 to 2099 to another date in that range, consistently across formats."""
    n_blocks, block_size = DAY_RADICES

    def parse_date(pattern: str, date_format: str) -> Column:
        day_offset = when(
            value.rlike(f"^{pattern}$"),
            date_diff(try_to_date(value, date_format), lit(FIRST_DAY)),
        )
        parsed = struct(day_offset.alias("day"), lit(date_format).alias("spelling"))
        return when(day_offset.between(0, n_blocks * block_size - 1), parsed)

    def rewrite(parsed: Column) -> Column:
        digits = array(floor(parsed.day / block_size), parsed.day % block_size)
        permuted = cipher.permute(digits, lit(list(DAY_RADICES)), lit("date"))
        new_date = let(
            permuted,
            lambda parts: date_add(
                lit(FIRST_DAY), (parts[0] * block_size + parts[1]).cast("int")
            ),
        )
        return when(
            parsed.isNotNull(), call_function("date_format", new_date, parsed.spelling)
        )

    return let(
        coalesce(*(parse_date(*format_spec) for format_spec in DATE_FORMATS)), rewrite
    )


PII_TYPES = {
    "email": PiiType(EMAIL, _pseudonymise_email),
    "card": PiiType(
        rf"[2-6]\d{{12,18}}|{GROUPED_CARD}|3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}",
        _pseudonymise_card,
    ),
    "iban": PiiType(
        rf"(?=[A-Z]{{2}}\d\d)(?:{GROUPED_IBAN}|[A-Z0-9]{{15,34}})", _pseudonymise_iban
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ip_address": PiiType(
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymise_ip_address
    ),
    "date": PiiType("|".join(dict(DATE_FORMATS)), _pseudonymise_date),
    "phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ -]?\d){7,14}",
        _pseudonymise_phone,
    ),
}
