"""Pseudonymise personal data (PII) by replacing it with realistic surrogates.

Mentions that differ only in case or separators normalise to the same *identity*. Each identity gets
a surrogate of the same kind from a keyed hash, so it is consistent across documents and cannot be
reversed without the key. A candidate that collides with a real identity in the corpus or with
another surrogate is rejected and regenerated, so distinct entities stay distinct.

Surrogates preserve length, separators, case and script. Card numbers and IBANs get valid check
digits. A known given name maps to another of the same gender and script. Other names become
pronounceable strings that preserve any gendered suffix. Only built-in Spark functions are used.
"""

import hmac
import logging
import string
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair.llm import corpus, entities
from tunnelair.operators.lookup import LookupTable
from tunnelair.workspace import materialize, store

SECRET_CONFIG_KEY = "spark.tunnelair.surrogateSecret"
_INSECURE_DEFAULT_KEY = "tunnelair trial key"

_ENTITY_KEYS = ["kind", "identity"]
_KINDS_WITH_SEPARATORS = ("card", "iban", "mac", "national_id", "phone")
_PRONOUNCEABLE_KINDS = ("street", "surname")

# After this many collisions, treat the format as exhausted and add one character per retry.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Scripts with vowel letters: (script regex, vowel regex, replacement vowels, replacement consonants).
_VOWEL_SCRIPTS = (
    (r"\p{IsLatin}", "[aeiouyà-æè-ïò-öø-ü]", "aeiou", "bcdfghklmnprstvz"),
    (r"\p{IsCyrillic}", "[аеёиоуыэюя]", "аеиоу", "бвгдзклмнпрст"),
    (r"\p{IsGreek}", "[αεηιουωάέήίόύώ]", "αεηιο", "βγδκλμνπρτ"),
)

# Replacement alphabets for other character classes. The first match takes precedence.
_ALPHABETS = (
    (r"\p{N}", string.digits),
    (r"\p{IsArabic}", _char_range("ت", "غ")),
    (r"\p{IsHebrew}", _char_range("א", "ת")),
    (r"\p{IsDevanagari}", _char_range("क", "न")),
    (r"\p{IsHiragana}", _char_range("か", "も")),
    (r"\p{IsKatakana}", _char_range("カ", "モ")),
    (r"\p{IsHangul}", _char_range("가", "깋")),
    (r"\p{IsHan}", _char_range("一", "仿")),
    (r"\p{L}", string.ascii_lowercase),
)


def get_secret_key(spark: SparkSession) -> str:
    """Return the key from the session config, or a public default suitable only for testing."""
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can test guesses against the surrogates",
        SECRET_CONFIG_KEY,
    )
    return _INSECURE_DEFAULT_KEY


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with surrogates, and add or overwrite the `n_replaced` column.

    Detects email, street, IP and MAC addresses, phone, card, IBAN and social security numbers,
    credentials, and names that follow a title or begin with a common given name. Once a name is
    detected, its parts are replaced throughout that document.

    Texts without PII, including null and empty ones, are unchanged. Long texts are scanned in full.
    If two identities generate the same surrogate, the smaller one keeps it. Duplicate rows and
    other columns are preserved, and empty input returns no rows.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    tokens = materialize(_extract_candidate_tokens(docs))
    mentions = tokens.filter("kind IS NOT NULL")
    surrogates = LookupTable.of(
        assign_surrogates(mentions.select(*_ENTITY_KEYS), key), _ENTITY_KEYS
    )
    replaced = surrogates.join_to(mentions).withColumn("token", _format_like_mention())
    sorted_tokens = F.sort_array(F.collect_set(F.struct("position", "token", "kind")))
    edits = (
        replaced.select(*tokens.columns)
        .union(tokens.filter("kind IS NULL"))
        .groupBy("key")
        .agg(F.bool_or("has_names").alias("has_names"), sorted_tokens.alias("all"))
        .select("key", F.struct("has_names", "all").alias("fact"))
    )

    edit_col = corpus.temp_column_name()
    edit = F.col(edit_col)
    unmatched_segments = F.split("text", _token_pattern(edit["has_names"]))
    segments = F.zip_with(
        unmatched_segments, edit["all"]["token"], lambda a, b: F.concat_ws("", a, b)
    )
    output_columns = {
        "text": F.when(edit.isNull(), F.col("text")).otherwise(
            F.array_join(segments, "")
        ),
        "n_replaced": F.zeroifnull(
            F.array_size(F.array_compact(edit["all"]["kind"]))
        ).cast("long"),
    }
    return (
        corpus.attach(docs, corpus.row_key(), edits, edit_col)
        .withColumns(output_columns)
        .drop(edit_col)
    )


def assign_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `identity`).

    Given names are permuted within their list, which keeps them unique. All other surrogates are
    checked for collisions with each other and with real identities. The result contains PII.
    """
    distinct_identities = materialize(identities.distinct())
    name_mapping = _build_given_name_mapping(key)
    name_lookup = F.create_map(*map(F.lit, chain.from_iterable(name_mapping.items())))
    assignments = [
        distinct_identities.filter("kind = 'given'").withColumn(
            "surrogate", name_lookup[F.col("identity")]
        )
    ]
    reserved = distinct_identities.select(F.col("identity").alias("surrogate"))
    pending = distinct_identities.filter("kind != 'given'")
    for attempt in count():
        accepted = materialize(
            _with_candidate_surrogate(pending, key, attempt)
            .join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(F.struct(*_ENTITY_KEYS)).alias("entity"))
            .select("entity.*", "surrogate")
            .filter(~F.col("surrogate").isin(*name_mapping))
        )
        assignments.append(accepted)
        rejected = store(pending.join(accepted, _ENTITY_KEYS, "left_anti"))
        if not rejected.n_rows:
            return reduce(DataFrame.union, assignments)
        pending = rejected.frame
        reserved = reserved.union(accepted.select("surrogate"))


def _token_pattern(has_names: Column) -> Column:
    """Return the token regex, including capitalised words as possible name parts if `has_names`."""
    return F.when(has_names, entities.STRUCTURED_OR_WORD).otherwise(entities.STRUCTURED)


def _extract_all_matches(text: Column | str, pattern: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_candidate_tokens(docs: DataFrame) -> DataFrame:
    """Extract candidate PII tokens with their `position`. Only those with a `kind` get replaced."""
    person_mentions = F.array_join(_extract_all_matches("text", entities.PERSON), " ")
    names = F.array_except(
        _extract_all_matches(person_mentions, entities.CAPITALISED_WORD),
        F.lit(entities.TITLES),
    )
    matched_docs = materialize(
        docs.select(corpus.row_key().alias("key"), corpus.text_or_empty().alias("text"))
        .filter(F.col("text").rlike(entities.STRUCTURED_OR_PERSON))
        .withColumn("names", names)
        .withColumn("has_names", F.size("names") > 0)
        .withColumn(
            "tokens", _extract_all_matches("text", _token_pattern(F.col("has_names")))
        )
        .drop("text")
        .dropDuplicates(["key"])
    )
    name_parts = matched_docs.selectExpr(
        "key", "explode(names) AS token", "true AS is_name"
    )
    tokens = matched_docs.select(
        "key", "has_names", F.posexplode("tokens").alias("position", "token")
    )
    uppercase_parts = name_parts.withColumn("token", F.upper("token"))

    token = F.col("token")
    given_names = [
        name.lower() for names in entities.GIVEN_NAMES.values() for name in names
    ]

    def build_label(kind: Column | str, prefix: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(prefix).alias("lead"))

    name_kind = F.when(F.lower(token).isin(given_names), "given").otherwise("surname")
    label = F.when(F.col("is_name"), build_label(name_kind, ""))
    for kind, prefix, body in entities.ENTITY_PATTERNS:
        pattern = f"^({prefix}){body}$"
        label = label.when(
            token.rlike(pattern), build_label(kind, F.regexp_extract(token, pattern, 1))
        )
    body = F.col("body")
    stripped_body = F.when(
        F.col("kind").isin(*_KINDS_WITH_SEPARATORS), F.regexp_replace(body, r"\W", "")
    )
    return (
        tokens.join(
            name_parts.union(uppercase_parts).distinct(), ["key", "token"], "left"
        )
        .select(*tokens.columns, F.inline_outer(F.array(label)))
        .withColumn("body", F.substr(token, F.length("lead") + 1))
        .withColumn("identity", F.lower(F.coalesce(stripped_body, body)))
    )


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to the next in a keyed shuffle of its list, so none maps to itself."""
    name_mapping = {}
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names), key=lambda name: _derive_key(key, name)
        )
        name_mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return name_mapping


def _derive_key(key: str, purpose: str) -> str:
    return hmac.digest(key.encode(), purpose.encode(), "sha256").hex()


def _with_candidate_surrogate(
    identities: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Add each identity's candidate `surrogate` for this attempt."""
    kind, identity, template, generated = map(
        F.col, ("kind", "identity", "shape", "drawn")
    )
    secret = F.lit(_derive_key(key, f"attempt {attempt}"))
    seed = F.sha2(
        F.concat(secret, F.sha2(F.concat_ws(":", secret, kind, identity), 256)), 256
    )
    first_alnum = F.regexp_extract(identity, r"[\p{L}\p{N}]", 0)
    pad_char = F.coalesce(F.nullif(first_alnum, F.lit("")), F.lit("0"))
    padded = F.concat(
        F.repeat(pad_char, max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)),
        identity,
    )
    is_hex = kind.isin("secret", "ipv6", "mac") & identity.rlike("^[0-9a-f:-]++$")

    def preserve_match(pattern: str) -> Column:
        prefix, matched = (
            F.regexp_extract(template, f"^(.*?)({pattern})", group) for group in (1, 2)
        )
        return F.overlay(generated, matched, F.length(prefix) + 1)

    first_char_preserved = F.concat(
        F.substring(template, 1, 1), F.substr(generated, F.lit(2))
    )
    surrogate = (
        F.when(kind == "email", preserve_match(r"\.[^.]++$"))
        .when(
            kind == "surname",
            preserve_match(f"(?<=...)(?:{'|'.join(entities.GENDERED_ENDINGS)})$"),
        )
        .when(kind == "street", preserve_match(entities.STREET_WORD))
        .when(
            kind == "card",
            _append_luhn_digit(F.left(first_char_preserved, F.length(generated) - 1)),
        )
        .when(
            kind == "iban",
            _build_iban(F.substring(identity, 1, 2), F.substr(generated, F.lit(5))),
        )
        .when(
            kind == "ipv4",
            F.array_join(F.transform(F.split(template, r"\."), _generate_octet), "."),
        )
        .when(kind == "phone", first_char_preserved)
        .otherwise(generated)
    )
    generator_inputs = F.struct(
        seed.alias("seed"), padded.alias("shape"), is_hex.alias("is_hex")
    )
    return (
        identities.select(*_ENTITY_KEYS, F.inline(F.array(generator_inputs)))
        .withColumn(
            "drawn",
            F.array_join(F.transform(_split_chars(template), _generate_character), ""),
        )
        .select(*_ENTITY_KEYS, F.explode(F.array(surrogate)).alias("surrogate"))
    )


def _split_chars(text: Column | str) -> Column:
    return F.split(text, "")


def _seeded_index(place: Column, n_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", place), n_choices)


def _generate_character(char: Column, place: Column) -> Column:
    def sample_char(alphabet: str) -> Column:
        return F.substring(
            F.lit(alphabet), _seeded_index(place, len(alphabet)).cast("int") + 1, 1
        )

    replacement = F.when(
        F.col("is_hex") & char.between("a", "f"), sample_char("abcdef")
    )
    is_pronounceable = F.col("kind").isin(*_PRONOUNCEABLE_KINDS)
    replacement = replacement.when(
        is_pronounceable & char.between("0", "9"), sample_char(string.digits[1:])
    )
    for script, vowel_class, vowels, consonants in _VOWEL_SCRIPTS:
        is_vowel = F.when(is_pronounceable, place % 2 == 1).otherwise(
            char.rlike(vowel_class)
        )
        letter = F.when(is_vowel, sample_char(vowels)).otherwise(
            sample_char(consonants)
        )
        replacement = replacement.when(char.rlike(script), letter)
    for char_class, alphabet in _ALPHABETS:
        replacement = replacement.when(char.rlike(char_class), sample_char(alphabet))
    return replacement.otherwise(char)


def _generate_octet(octet: Column, place: Column) -> Column:
    """Generate a number with as many digits as `octet`; three-digit values are valid in IPv4."""
    lower_bound = F.pow(10, F.length(octet) - 1).cast("long")
    upper_bound = F.when(F.length(octet) == 3, 255).otherwise(10 * lower_bound)
    return (lower_bound + _seeded_index(place, upper_bound - lower_bound)).cast(
        "string"
    )


def _append_luhn_digit(digits: Column) -> Column:
    def to_luhn_value(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(place % 2 == 0, doubled).otherwise(digit).cast("int")

    total = F.aggregate(
        F.transform(_split_chars(F.reverse(digits)), to_luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    remainder = F.aggregate(
        _split_chars(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _format_like_mention() -> Column:
    """Apply the separators or case of the mention's `body` to `surrogate`, and prepend `lead`."""

    def match_case(replacement: Column, original: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    separators = F.split("body", r"\w")
    uniform_case_chars = _split_chars(match_case(F.col("surrogate"), F.col("body")))
    separated_chars = F.zip_with(
        separators, uniform_case_chars, lambda a, b: F.concat_ws("", a, b)
    )
    mixed_case_chars = F.zip_with(
        _split_chars("surrogate"), _split_chars("body"), match_case
    )
    formatted = (
        F.when(
            F.col("kind").isin(*_KINDS_WITH_SEPARATORS),
            F.array_join(separated_chars, ""),
        )
        .when(F.col("body") == F.lower("body"), F.col("surrogate"))
        .when(F.col("body") == F.upper("body"), F.upper("surrogate"))
        .otherwise(F.array_join(mixed_case_chars, ""))
    )
    return F.concat("lead", formatted)
