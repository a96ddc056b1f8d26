"""Generate synthetic labelled sentences to bootstrap the PII tagger.

The tagger uses only word shapes and cue words, so the sentences are templates filled with random characters.
None of them describes a real person or credential. Add annotated sentences from your own corpus to cover
more formats.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from clinicmart.runtime.literals import create_literal_table

# Template syntax: <kind:...> labels a span, {a|b} is a random choice and # is a digit. %w is a lowercase word,
# %W a capitalized word, %h a hex string, %k an uppercase key and %r a mixed-case key.
PII_TEMPLATES = (
    "{Mr|Mrs|Ms|Dr|Prof|Mme|Herr|Frau|Sr}{.|} <name:%W{| %W}>",
    "{my|My|her|His|the} {name is|name was} <name:%W %W>",
    "{Name|name|Author|Patient|Attn|Contact}: <name:%W %W>",
    "{Dear|Hello|signed|contact|Contact|named|called} <name:%W %W>",
    "{Regards|Sincerely},{ |\n}<name:%W %W>",
    "<address:#{|#|##|###} %W{| %W} {Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Drive}>",
    "{password|passwd|pwd|secret|token|api_key|PASSWORD|Token}{=|=|: | = }<secret:{%h|%h|%r}>",
    '{password|secret|token|api_key|apikey|SECRET}{=| = |: }"<secret:{%h|%h|%r}>"',
    "{Bearer|password is|token} <secret:{%h|%r}>",
    "<secret:%k>",
    "{SSN |ssn: ||}<id_number:###-##-####>",
    "{tel |phone: ||}<local_phone:{(###) |(###) |###-}###-####>",
    "{born|born on|Born|DOB:|dob|date of birth:|birthday is} <birth_date:{##/##/####|####-##-##|##.##.####}>",
)
# Text that resembles PII but is not, plus structured PII that the regular expressions already handle.
HARD_NEGATIVE_TEMPLATES = (
    "%W %W{| %W| %W %W}",
    "%W" + "{| %W %W}" * 12,
    "St" + "{| St St}" * 6,
    "the %W %W, {Version|version} #{.#|.#.|.|}",
    "%W under {CC BY-NC #.#|the MIT %W|the GNU %W %W %W}.",
    "{#|##|###|####|#####|#############|################|###################|####################}{| %W| st}",
    "{####-####-####-####|#### #### #### ####|##-##|###-###|####-####|(###)|(####)|#,###.##}",
    "{#|##|###}.{#|##|###}.{#|##|###}.{#|##|###}",
    "{on |since |}{##/##/####|####-##-##|##.##.####|##:##}",
    "%w{.##|.%w|}@%w{#|}.%w.%w",
    "{st|St|road|Street|key|Key|token|secret|password|name|Name|born|contact|dear|hi|dr}{|.|,}",
    "%W {St|st|Is|On|Was|Street}{| St St| %W}",
    "{is|was|on}{|.|,} %W %W",
    "%w{=| = |: }{%w|##|%W}",
)

_PART_PATTERN = re.compile(r"<(\w+):([^>]*)>|([^<]+)")
_PLACEHOLDER_PATTERN = re.compile(r"#|%\w")
_CHOICE_PATTERN = re.compile(r"\{([^}]*)\}")


def generate_training_examples(
    spark: SparkSession, examples_per_template: int = 40, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of sentences with ``text`` and ``spans`` (kind, start and end in code points)."""
    rng = Random(seed)
    rows = [
        _generate_example(template, rng)
        for template in PII_TEMPLATES + HARD_NEGATIVE_TEMPLATES
        for _ in range(examples_per_template)
    ]
    return create_literal_table(
        spark,
        rows,
        "text string, spans array<struct<kind string, start bigint, end bigint>>",
    )


def _generate_example(template: str, rng: Random) -> tuple[str, list[dict]]:
    apply_case = rng.choice([str] * 7 + [str.upper])
    noise_suffix = rng.choice(
        [""] * 9 + ["!!", " |", "###", "$$$", "***", "%%%", "&&&"]
    )

    def generate_filler() -> str:
        endings = [""] * 10 + [",", ".", ".", ".\n"]
        words = "".join(
            f"{_word(rng)}{rng.choice(endings)}{noise_suffix} "
            for _ in range(rng.randint(0, 5))
        )
        sentences = re.sub(
            r"(?<=\. )\w|(?<=\n )\w", lambda match: match[0].upper(), words
        )
        return " ".join(map(apply_case, sentences.split(" ")))

    text, spans = generate_filler(), []
    resolved_template = _CHOICE_PATTERN.sub(
        lambda match: rng.choice(match[1].split("|")), template
    )
    for kind, span_part, plain_part in _PART_PATTERN.findall(resolved_template):
        start = len(text)
        text += _PLACEHOLDER_PATTERN.sub(
            lambda match: _fill_placeholder(match[0], rng), span_part or plain_part
        )
        if kind:
            spans.append({"kind": kind, "start": start, "end": len(text)})
    separator = rng.choice([" ", " ", " ", ", ", ". ", ".\n"])
    suffix = generate_filler()
    return (
        text
        + separator
        + (suffix[:1].upper() + suffix[1:] if "." in separator else suffix),
        spans,
    )


def _word(rng: Random) -> str:
    return "".join(
        rng.choices(ascii_lowercase, k=min(1 + int(rng.expovariate(1 / 6)), 26))
    )


def _fill_placeholder(placeholder: str, rng: Random) -> str:
    def generate_key(alphabet: str, lengths: tuple[int, ...]) -> str:
        return (
            rng.choice(alphabet)
            + "".join(rng.choices(alphabet + digits, k=rng.choice(lengths) - 2))
            + "7"
        )

    generators = {
        "#": lambda: rng.choice(digits),
        "%w": lambda: _word(rng),
        "%W": lambda: rng.choice(ascii_uppercase) + _word(rng)[:12],
        "%h": lambda: generate_key("abcdef", (8, 12, 18, 24, 32, 40)),
        "%k": lambda: generate_key(ascii_uppercase, (20, 20, 32)),
        "%r": lambda: generate_key(ascii_letters, (8, 10, 14, 16, 24, 40)),
    }
    return generators[placeholder]()
