"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A single regex finds candidates. Each candidate that passes validation is replaced with another valid
value of the same format, chosen by a keyed Feistel permutation. Equal values map to the same pseudonym
across documents, regardless of separators, and distinct values never collide. No lookup table or
shuffle is required.

========  ================================  ======================================
Kind      Valid if                          Preserved
========  ================================  ======================================
email     it has a local part and a domain  domain, punctuation, letter case
iban      it passes the mod-97 check        country; check digits are recomputed
card      it passes the Luhn check          first digit; check digit is recomputed
date      it is a date from 1900 to 2099    date format
ssn       area, group and serial are valid
ipv4      octets are 0 to 255, unpadded     the width of each octet
phone     it has 8 to 15 digits             country prefix
========  ================================  ======================================
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumcast.llm.expressions import let
from podiumcast.llm.feistel import Cipher

# The 73,049 days from 1900 to 2099 are encoded as two-digit mixed-radix numbers.
_FIRST_DAY = "1900-01-01"
_LAST_DAY = "2099-12-31"
_DAY_RADICES = (17, 4297)


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and list the kind of each replaced value in ``pseudonym_kinds``.

    All rows and other columns pass through, except that an existing ``pseudonym_kinds`` column is
    overwritten. Null and empty texts are unchanged, long texts are scanned in full, and duplicate rows
    produce identical output. Empty input returns an empty DataFrame.

    The query plan contains a digest of the secret, so Spark event logs are as sensitive as the secret.
    """
    return _replace_pii(docs, Cipher(secret))


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same secret."""
    return _replace_pii(docs, Cipher(secret, inverse=True))


def _split_characters(value: Column) -> Column:
    return F.split(value, "")


def _strip_separators(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _restore_separators(template: Column, stripped: Column) -> Column:
    """Replace the alphanumeric characters of ``template`` with those of ``stripped``, keeping its separators."""

    def fill_template(source: Column) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            source_pos = F.length(_strip_separators(F.left(template, index + 1)))
            return F.when(
                character.rlike("[0-9A-Za-z]"), F.substring(source, source_pos, 1)
            ).otherwise(character)

        return F.array_join(
            F.transform(_split_characters(template), replace_character), ""
        )

    return let(stripped, fill_template)


def _permute_characters(value: Column, cipher: Cipher, tweak: Column) -> Column:
    """Map digits to digits and letters to letters of the same case, leaving other characters unchanged."""

    def encode_character(character: Column) -> Column:
        code = F.ascii(character)
        alphabet = F.array(code, F.lit(1))
        for first, last in (b"09", b"AZ", b"az"):
            alphabet = F.when(
                code.between(first, last), F.lit([first, last - first + 1])
            ).otherwise(alphabet)
        return let(
            alphabet,
            lambda char_range: F.array(
                char_range[0], char_range[1], code - char_range[0]
            ),
        )

    def permute_symbols(symbols: Column) -> Column:
        radices, offsets = (
            F.transform(symbols, _item_getter(index)) for index in (1, 2)
        )
        permuted = cipher.permute(offsets, radices, tweak)
        return F.array_join(
            F.zip_with(
                symbols, permuted, lambda symbol, offset: F.char(symbol[0] + offset)
            ),
            "",
        )

    return let(F.transform(_split_characters(value), encode_character), permute_symbols)


def _item_getter(index: int) -> Callable[[Column], Column]:
    return lambda array: array[index]


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat_ws(
        "@", _permute_characters(local_part, cipher, F.lower(domain)), domain
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    country = value.substr(1, 2)
    account = F.substr(_strip_separators(value), F.lit(5))

    def with_check_digits(bban: Column) -> Column:
        def update_remainder(acc: Column, character: Column) -> Column:
            return (
                F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97
            )

        remainder = F.aggregate(
            _split_characters(F.concat(bban, country, F.lit("00"))),
            F.lit(0),
            update_remainder,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    pseudonym = let(_permute_characters(account, cipher, country), with_check_digits)
    return F.when(
        with_check_digits(account) == _strip_separators(value),
        _restore_separators(value, pseudonym),
    )


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    total = F.aggregate(
        F.transform(_split_characters(F.reverse(digits)), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    digits = _strip_separators(value)
    network = value.substr(1, 1)
    account = F.substring(digits, 2, F.length(digits) - 2)
    permuted = _permute_characters(account, cipher, F.concat(F.lit("card"), network))
    pseudonym = let(F.concat(network, permuted), _with_luhn_digit)
    return F.when(
        _with_luhn_digit(F.concat(network, account)) == digits,
        _restore_separators(value, pseudonym),
    )


def _make_date_pseudonymizer(field_order: str) -> Callable[[Column, Cipher], Column]:
    """Return a pseudonymizer for dates with the given year, month and day order, such as ``"dmy"``."""

    def pseudonymize_date(value: Column, cipher: Cipher) -> Column:
        parts = F.split(value, r"\D")
        epoch = F.lit(_FIRST_DAY).cast("date")
        radix = _DAY_RADICES[1]
        date = F.concat_ws(
            "-", *(parts[field_order.index(part)] for part in "ymd")
        ).try_cast("date")
        day_offset = F.datediff(date, epoch)
        digits = F.array(F.floor(day_offset / radix), day_offset % radix)
        permuted = cipher.permute(digits, F.lit(list(_DAY_RADICES)), F.lit("date"))

        def format_date(new_digits: Column) -> Column:
            fields = F.split(
                F.date_add(
                    epoch, (new_digits[0] * radix + new_digits[1]).cast("int")
                ).cast("string"),
                "-",
            )
            return F.concat(*(fields["ymd".index(part)] for part in field_order))

        return F.when(
            date.between(_FIRST_DAY, _LAST_DAY),
            _restore_separators(value, let(permuted, format_date)),
        )

    return pseudonymize_date


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    # Valid ranges: area 1-899 (excluding 666), group 1-99, serial 1-9999.
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    offsets = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new_offsets: Column) -> Column:
        new_area = new_offsets[0] + 1 + (new_offsets[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, new_offsets[1] + 1, new_offsets[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(cipher.permute(offsets, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn),
    )


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    offsets = F.zip_with(
        octets, lower_bounds, lambda octet, lower_bound: octet.cast("int") - lower_bound
    )
    in_range = F.array_min(
        F.zip_with(offsets, radices, lambda offset, radix: offset.between(0, radix - 1))
    )
    permuted = cipher.permute(offsets, radices, F.lit("ipv4"))
    new_octets = F.zip_with(
        permuted,
        lower_bounds,
        lambda offset, lower_bound: (offset + lower_bound).cast("string"),
    )
    return F.when(in_range, F.array_join(new_octets, "."))


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    digits = _strip_separators(value)
    is_international = value.rlike(r"^\+[2-9]")
    # North American numbers are identified by their last ten digits; the leading 1 is optional.
    prefix = F.left(
        digits, F.when(is_international, 2).otherwise(F.length(digits) - 10)
    )
    tweak = F.concat_ws("+", F.lit("phone"), F.when(is_international, prefix))
    permuted = _permute_characters(
        F.substr(digits, F.length(prefix) + 1), cipher, tweak
    )
    return F.when(
        F.length(digits).between(8, 15),
        _restore_separators(value, F.concat(prefix, permuted)),
    )


class _PiiFormat(NamedTuple):
    """A supported PII format. ``pseudonym`` returns null for values that match ``pattern`` but fail validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


# Patterns depend only on properties that pseudonymization preserves, so ``restore`` finds the same candidates.
_PII_FORMATS = (
    _PiiFormat(
        "email",
        r"(?<![._%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    _PiiFormat(
        "date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", _make_date_pseudonymizer("ymd")
    ),
    _PiiFormat("date", r"\d\d\.\d\d\.\d{4}", _make_date_pseudonymizer("dmy")),
    _PiiFormat("date", r"\d\d/\d\d/\d{4}", _make_date_pseudonymizer("mdy")),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
        r"|\+[2-9](?:\d{7,14}|\d{0,2}(?:[ -]\d{1,4}){1,4}[ -]\d{2,8})",
        _pseudonymize_phone,
    ),
)
# A candidate must not be part of a longer word or dotted number, but a date may be followed by a time.
_CANDIDATE_PATTERN = (
    r"(?<![0-9A-Za-z])(?<!\d\.)"
    f"(?:{'|'.join(pii_format.pattern for pii_format in _PII_FORMATS)})"
    r"(?=T\d\d:|(?![0-9A-Za-z]|\.\d))"
)


def _build_replacement(value: Column, cipher: Cipher) -> Column:
    """Return a struct of the candidate's kind and pseudonym. The pseudonym is null if validation fails."""

    def add_format_case(fallback: Column, pii_format: _PiiFormat) -> Column:
        replacement = F.struct(
            F.lit(pii_format.kind).alias("kind"),
            pii_format.pseudonym(value, cipher).alias("pseudonym"),
        )
        return F.when(
            value.rlike(f"^(?:{pii_format.pattern})$"), replacement
        ).otherwise(fallback)

    return reduce(add_format_case, reversed(_PII_FORMATS), F.lit(None))


def _replace_pii(docs: DataFrame, cipher: Cipher) -> DataFrame:
    text = F.col("row.text").cast("string")

    def build_result(new_text: Column, kinds: Column) -> Column:
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    def replace_candidates(candidates: Column) -> Column:
        def rebuild_text(replacements: Column) -> Column:
            values = F.zip_with(
                replacements["pseudonym"],
                candidates,
                lambda new, old: F.coalesce(new, old),
            )
            segments = F.zip_with(
                F.split(text, _CANDIDATE_PATTERN),
                values,
                lambda prefix, new: F.concat_ws("", prefix, new),
            )
            valid_replacements = F.filter(
                replacements, lambda replacement: replacement["pseudonym"].isNotNull()
            )
            return build_result(F.array_join(segments, ""), valid_replacements["kind"])

        return let(
            F.transform(candidates, lambda value: _build_replacement(value, cipher)),
            rebuild_text,
        )

    # Most texts contain no digit or "@", so a cheap pre-check lets them skip the expensive regex.
    replaced = let(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), replace_candidates
    )
    result = F.when(text.rlike("[0-9@]"), replaced).otherwise(
        build_result(text, F.array().cast("array<string>"))
    )
    rewritten = docs.select(F.struct("*").alias("row")).select(
        "row", result.alias("result")
    )
    row = F.col("row").withField("text", F.col("result.text"))
    row = row.withField("pseudonym_kinds", F.col("result.kinds"))
    return rewritten.select(row.alias("row")).select("row.*")
