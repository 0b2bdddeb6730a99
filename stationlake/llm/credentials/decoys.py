"""Generate synthetic training data for a corpus that has no manually labeled findings.

Random values in credential formats, along with non-secret lookalikes, are inserted into excerpts
of the corpus. None of the generated values is a real credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.llm.credentials.network import Window
from stationlake.llm.credentials.rules import candidates
from stationlake.llm.support.samples import bounded_sample

N_SYNTHETIC_EXAMPLES = 6000

_EXCERPT_CHARS = 160

# In a template, {hex:8-12} expands to 8 to 12 characters of that alphabet, and {word} to a word.
_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "HEX": string.digits + "ABCDEF",
    "upper": string.digits + string.ascii_uppercase,
    "lower": string.digits + string.ascii_lowercase,
    "mixed": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "any": string.digits + string.ascii_letters + "!#$%^&*_-",
}
_PLACEHOLDER = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")

# Value templates, in order: always secret, secret depending on the context, and never secret.
_PROVIDER_TOKEN_TEMPLATES = (
    "AKIA{upper:16-16}",
    "ASIA{upper:16-16}",
    "ghp_{mixed:36-36}",
    "glpat-{mixed:20-20}",
    "xoxb-{digit:11-13}-{mixed:24-24}",
    "sk_live_{mixed:24-32}",
    "sk-{mixed:32-48}",
    "AIza{mixed:35-35}",
    "eyJ{mixed:17-33}.eyJ{mixed:20-60}.{mixed:43-43}",
)
_RANDOM_TOKEN_TEMPLATES = (
    "{hex:16-64}",
    "{HEX:16-64}",
    "{mixed:12-40}",
    "{lower:12-32}",
    "{base64:22-64}==",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
)
_PASSWORD_TEMPLATES = (
    "{any:8-20}",
    "{Word}{digit:1-4}{Word}",
    "{word}{word}{digit:1-4}",
    "{Word}#{digit:4-6}",
)
_DUMMY_SECRET_TEMPLATES = (
    "YOUR_{WORD}_HERE",
    "your-{word}-key",
    "xxxxxxxxxxxxxxxx",
    "<{word}_{word}>",
    "${WORD}_{WORD}",
    "os.environ[{WORD}]",
    "settings.{word}_{word}",
    "get{Word}{Word}(",
)
_NON_SECRET_TEMPLATES = (
    "{word}.{digit:1-3}@{word}{digit:0-2}.{word}.com",
    "{WORD}.{digit:1-3}@{WORD}{digit:0-2}.{WORD}.ORG",
    "{Word}{word}.{digit:1-3}@mail{digit:1-2}.example.com",
    "https://{word}.net/{word}/{digit:2-6}/{word}.html",
    "/usr/{word}/{word}{digit:1-2}/{word}_{digit:2-8}.txt",
    "{Word}-{digit:1-2}.{digit:1-2}",
    "{WORD}-{digit:1-1}.{digit:1-1}-{word}",
    "v{digit:1-2}.{digit:1-2}.{digit:1-3}-rc{digit:1-1}",
    "20{digit:2-2}-{digit:2-2}-{digit:2-2}T{digit:2-2}:{digit:2-2}",
    "{word}{Word}{Word}{digit:0-2}",
    "{word}_{word}_{digit:1-3}",
    "{word}.{Word}",
)

# Context templates. The "|" marks where the value is inserted.
_SECRET_CONTEXTS = (
    'password = "|"',
    "passwd: |",
    "pwd=|;",
    "{WORD}_PASS=|",
    "{WORD}_SECRET=|",
    '"{word}_secret": "|",',
    'token = "|"',
    "?access_token=|",
    "api_key: '|'",
    "X-Api-Key: |",
    "Authorization: Bearer |",
    "--password |",
    "the password is |",
    "{word}://{word}:|@{word}",
)
_NON_SECRET_CONTEXTS = (
    "commit |",
    "sha256: |",
    "md5 |",
    "checksum = '|'",
    'ETag: "|"',
    '"{word}_id": "|",',
    "id=|",
    "order number |",
    "user: |",
    "/{word}/ |",
)
_NEUTRAL_CONTEXTS = ("|", "|", "|.", "(|)", "\n|\n", "{Word}: |")

# Each category is (is_secret, value templates, context templates, sampling weight).
_EXAMPLE_CATEGORIES = (
    (True, _PROVIDER_TOKEN_TEMPLATES, _NEUTRAL_CONTEXTS * 3 + _SECRET_CONTEXTS, 3),
    (True, _RANDOM_TOKEN_TEMPLATES + _PASSWORD_TEMPLATES, _SECRET_CONTEXTS, 6),
    (False, _RANDOM_TOKEN_TEMPLATES + _PASSWORD_TEMPLATES[1:], _NON_SECRET_CONTEXTS, 4),
    (False, _DUMMY_SECRET_TEMPLATES, _SECRET_CONTEXTS, 2),
    (False, _NON_SECRET_TEMPLATES, _NEUTRAL_CONTEXTS, 5),
)


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        name, min_length, max_length = placeholder.groups()
        if name in _ALPHABETS:
            length = rng.randint(int(min_length), int(max_length))
            return "".join(rng.choices(_ALPHABETS[name], k=length))
        word = rng.choice(words)
        return {"word": word.lower(), "Word": word.capitalize(), "WORD": word.upper()}[
            name
        ]

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _generate_labeled_findings(excerpt: str, rng: random.Random) -> Iterator[dict]:
    """Insert one synthetic value into an excerpt and label the candidates that overlap it."""
    [(is_secret, templates, contexts, _)] = rng.choices(
        _EXAMPLE_CATEGORIES, [category[-1] for category in _EXAMPLE_CATEGORIES]
    )
    words = [*re.findall("[A-Za-z]{3,}", excerpt), "admin", "sample"]
    prefix, suffix = _fill_template(rng.choice(contexts), words, rng).split("|")
    insert_at = rng.randint(0, len(excerpt))
    before = f"{excerpt[:insert_at]} {prefix}".lstrip()
    value = _fill_template(rng.choice(templates), words, rng)
    text = f"{before}{value}{suffix} {excerpt[insert_at:]}".rstrip()
    for start, end in candidates(text):
        if start < len(before) + len(value) and end > len(before):
            yield {**Window.around(text, start, end)._asdict(), "is_secret": is_secret}


def generate_synthetic_findings(
    docs: DataFrame, n_decoys: int = N_SYNTHETIC_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate about ``n_decoys`` labeled findings for ``train_detector``.

    Excerpts are sampled from at most ``n_decoys`` documents.
    """
    excerpts_df = docs.selectExpr(
        "doc_id", f"right(coalesce(text, ''), {_EXCERPT_CHARS}) AS excerpt"
    )
    sampled_excerpts = [
        row.excerpt for row in bounded_sample(excerpts_df, n_decoys, seed)
    ] or [""]
    rng = random.Random(seed)
    excerpts = islice(cycle(sampled_excerpts), n_decoys)
    findings = [
        finding
        for excerpt in excerpts
        for finding in _generate_labeled_findings(excerpt, rng)
    ]
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(findings))
