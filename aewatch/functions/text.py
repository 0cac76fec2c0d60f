"""Tokenizer and phrase vocabularies of the text extractor.

Tokens are found on lower-cased text, left to right, taking the first that
matches of: ``n/v`` not followed by a word character, a run of Unicode letters
and digits, or one character that is neither a letter, a digit nor one of
space, tab, newline, carriage return, form feed. So ``life-threatening`` is
three tokens, ``N/V`` is one, and a no-break space or ``—`` is a token of its
own. Dictionary phrases are tokenized by the same rule (with the ``regex``
package, whose classes agree with Java's on these patterns), and a phrase
matches a run of consecutive equal tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex

from aewatch.config import AEConfig

TOKEN_PATTERN = r"n/v(?![\p{L}\p{N}_])|[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r\f]"
# The same tokens on the original text, each with the white space before it,
# so that joining a run of pieces gives the note's own characters.
PIECE_PATTERN = r"[ \t\n\r\f]*(?:(?i:n/v)(?![\p{L}\p{N}_])|[\p{L}\p{N}]+|[^\p{L}\p{N} \t\n\r\f])"
# The one letter whose lower case is two characters. A stand-in of two characters takes
# its place while the original text is cut, so that both cuts fall alike.
DOTTED_I, DOTTED_I_STAND_IN = "\u0130", "\u3400\u0307"
LEADING_SPACE = r"^[ \t\n\r\f]+"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)

# Phrase classes.
AE = "AE"
DRUG = "DRUG"
SEVERITY = "SEVERITY"
PRE_NEG = "PRE_NEG"
POST_NEG = "POST_NEG"
PSEUDO_NEG = "PSEUDO_NEG"
TERMINATOR = "TERMINATOR"
ENTITY_CLASSES = (AE, DRUG)


def tokenize(text: str) -> list[str]:
    """Tokens of a text (lower-cased), as the Spark jobs produce them."""
    return _TOKEN_RE.findall(text.lower())


@dataclass(frozen=True)
class Phrase:
    cls: str
    phrase: str
    tokens: tuple[str, ...]
    concept: str | None = None
    grade: int | None = None

    @property
    def key(self) -> str:
        return " ".join(self.tokens)


def compile_vocabulary(cfg: AEConfig) -> list[Phrase]:
    """All phrases the extractor looks for, tokenized."""
    out: list[Phrase] = []

    def add(cls, phrase, concept=None, grade=None):
        toks = tuple(tokenize(phrase))
        if toks:
            out.append(Phrase(cls, phrase.lower(), toks, concept, grade))

    for surface, concept in cfg.ae_synonyms.items():
        add(AE, surface, concept)
    for drug in cfg.drug_phrases:
        add(DRUG, drug, drug)
    for term, grade in cfg.severity_terms.items():
        add(SEVERITY, term, None, int(grade))
    if cfg.negation_enabled:
        for p in cfg.pre_negations:
            add(PRE_NEG, p)
        for p in cfg.post_negations:
            add(POST_NEG, p)
        for p in cfg.pseudo_negations:
            add(PSEUDO_NEG, p)
        for p in cfg.scope_terminators:
            add(TERMINATOR, p)
    return out
