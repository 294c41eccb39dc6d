"""PII candidate patterns and the labeling functions (labelers) that vote on their matches.

Patterns are Java regular expressions, written to run in linear time and constant stack space on any input. Each labeler
uses a candidate's `kind`, `value` and surrounding context (`before`, `after`) to vote 1 (PII), -1 (not PII) or 0 (abstain).
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


class Kind(NamedTuple):
    """A PII type. Candidates are leftmost, non-overlapping `pattern` matches in texts passing the `hint` prefilter."""

    name: str
    hint: str
    pattern: str


# Kinds that are always reported when a match passes validation, listed in output order.
BASE_KINDS = (
    Kind(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Kind("ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    Kind("card", "digit", r"[0-9](?:[ -]?[0-9])++"),
    Kind("phone", "plus", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Lowercase word lists, pipe-delimited for use as regex alternations.
TITLES = (
    "dame|dr|frau|herr|madame|miss|mme|monsieur|mr|mrs|ms|prof|señor|señora|sir|sr|sra"
)
OPENERS = "ask|bonjour|call|contact|dear|email|hallo|hello|hi|hola|meet|patient|regards|thanks"
GIVEN_NAMES = (
    "ahmed|alice|andreas|anna|antonio|barbara|camille|carlos|carmen|charles|claire|daniel|david|elizabeth|emily|emma|"
    "fatima|francisco|françois|isabel|jacques|james|jane|javier|jean|jennifer|john|jorge|josé|joseph|juan|julia|jürgen|"
    "karen|klaus|laura|linda|lucía|luis|lukas|manuel|maria|marie|maría|mary|michael|michel|miguel|mohammed|monika|"
    "nathalie|nicolas|olivia|patricia|paul|peter|petra|pierre|priya|richard|robert|sabine|sarah|sophie|stefan|susan|"
    "thomas|ursula|william|wolfgang"
)
FAMILY_NAMES = (
    "becker|bernard|brown|davis|dubois|dupont|durand|fernández|fischer|garcia|garcía|gonzález|hoffmann|johnson|jones|"
    "khan|kim|lee|leroy|lópez|martin|martínez|meyer|miller|moreau|müller|nguyen|patel|pérez|rodríguez|sánchez|schmidt|"
    "schneider|singh|smith|taylor|wagner|wang|weber|williams|wilson"
)
NOT_PEOPLE = (
    "airport|avenue|bank|city|college|commons|company|corporation|foundation|general|hospital|hotel|inc|institute|"
    "kingdom|license|limited|museum|public|republic|reserved|rights|road|school|states|street|university"
)
STREET_TYPES = "ave|avenue|blvd|boulevard|court|drive|lane|place|rd|road|square|st|street|terrace|way"
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|orange|outlook|proton|web|yahoo"
ROLE_MAILBOXES = (
    "admin|contact|help|info|no-reply|noreply|office|postmaster|sales|support"
)
IMPERSONAL_CUES = "build|chapter|doi|invoice|isbn|model|order|page|published|ref|release|released|serial|sku|version"
UNITS = "%|bytes|eur|gb|items|kg|km|mb|ms|units|usd"
CUES = {
    "email": "contact|correo|courriel|e-mail|email|mail|write",
    "ip": "address|client|host|ip|login",
    "card": "amex|card|carte|karte|mastercard|paid|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|téléphone|teléfono",
    "national_id": "insurance|security|ssn|taxpayer",
    "birth_date": "birth|birthday|born|dob|geboren|nacida|nacido|naissance|née",
    "iban": "account|compte|cuenta|iban|konto",
    "address": "address|adresse|deliver|dirección|live|lives|ship",
}

# Kinds that are reported only when the classifier's score meets the probability threshold.
LEARNT_KINDS = (
    Kind(
        "local_phone",
        "digit",
        r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    ),
    Kind("national_id", "digit", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    Kind(
        "birth_date",
        "digit",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)",
    ),
    Kind(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?(?!\w)",
    ),
    Kind("address", "digit", r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+"),
    Kind(
        "name",
        "any",
        # Two or three capitalised words, where the first is not a title or greeting.
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        rf"(?<!(?<!\p{{L}})(?iu:{TITLES}|{OPENERS}))"
        r"(?: \p{Lu}\p{Ll}++){1,2}+",
    ),
)
KINDS = BASE_KINDS + LEARNT_KINDS


def hints(text: Column) -> dict[str, Column]:
    """Return cheap prefilters that avoid evaluating most patterns on most texts."""
    return {
        "any": lit(True),
        "at": text.contains("@"),
        "plus": text.contains("+"),
        "digit": text.rlike("[0-9]"),
    }


def passes_validation() -> Column:
    """Return whether a candidate passes the validation rules for its kind, or null if the kind has none."""
    value = col("value")
    digits = regexp_replace("value", "[^0-9]", "")
    return (
        when(_is_kind("email"), True)
        .when(
            _is_kind("ip"),
            forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255),
        )
        .when(
            _is_kind("card"),
            when(length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(_is_kind("phone"), length(digits).between(9, 15))
        .when(_is_kind("local_phone"), digits.rlike("^[2-9]..[2-9]"))
        .when(_is_kind("national_id"), ~value.rlike("^(000|666|9..)|-00-|-0000"))
        .when(_is_kind("iban"), _passes_mod_97(replace(value, lit(" "))))
    )


def labeler_votes() -> dict[str, Column]:
    """Return vote expressions keyed by labeler name."""
    value, before, after = (lower(name) for name in ("value", "before", "after"))
    cues = {**CUES, "local_phone": CUES["phone"]}
    has_cue = coalesce(
        *(
            when(_is_kind(kind), before.rlike(_preceding_cue_pattern(words)))
            for kind, words in cues.items()
        )
    )
    has_name_cue = before.rlike(
        rf"(?U)\b({TITLES}|{OPENERS}|name|name is|signed)[.:,]? $"
    )
    return {
        "regex_format": _vote(col("is_well_formed"), ~col("is_well_formed")),
        "regex_filler": _vote(
            against=value.rlike(r"^\W*+(\d)(?:\W*+\1)++$|^(\S++) \2( |$)")
        ),
        "gazetteer_given_name": _vote(
            _is_kind("name") & value.rlike(f"(^| )({GIVEN_NAMES}) ")
        ),
        "gazetteer_family_name": _vote(
            _is_kind("name") & value.rlike(f" ({FAMILY_NAMES})$")
        ),
        "gazetteer_not_a_person": _vote(
            against=_is_kind("name") & value.rlike(f"(^| )({NOT_PEOPLE})( |$)")
        ),
        "gazetteer_street": _vote(
            _is_kind("address") & value.rlike(f" ({STREET_TYPES})( |$)")
        ),
        "gazetteer_mailbox": _vote(
            value.rlike(rf"@({MAIL_PROVIDERS})\."), value.rlike(f"^({ROLE_MAILBOXES})@")
        ),
        "context_cue": _vote(has_cue | (_is_kind("name") & has_name_cue)),
        "context_impersonal": _vote(
            against=before.rlike(rf"\b({IMPERSONAL_CUES})\W{{1,3}}(no\W+|number\W+)?$")
        ),
        "context_numbered": _vote(against=before.rlike(r"(\bno\.|\bnr\.?|#) ?$")),
        "context_unit": _vote(against=after.rlike(rf"^ ?({UNITS})(?!\p{{L}})")),
    }


def shape_features() -> dict[str, Column]:
    """Return binary features that no labeler uses, so the classifier can generalise beyond the votes."""
    features = {
        "is_field_value": col("before").rlike(r"""[:=] ?["']?$"""),
        "starts_sentence": col("before").rlike(r"(^|[.!?]\s|\n)\z"),
        "ends_clause": col("after").rlike(r"^([.,;\n]|\z)"),
        "is_long": length("value") > 20,
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return when(lit(against), -1).when(lit(in_favour), 1).otherwise(0)


def _preceding_cue_pattern(words: str) -> str:
    return rf"(?U)\b({words})\b[^\n]{{0,20}}\z"


def _passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
