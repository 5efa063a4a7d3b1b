"""URL classification with allow and block rules, falling back to a weighted vocabulary when no rule matches."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.tasks import to_valid_utf8, with_arrow_columns

ALLOW, BLOCK = "allow", "block"
MAX_LIST_CHARS = 2**25

# Terms that on their own identify adult, gambling, pharmacy-spam, piracy and link-scheme sites.
STRICT_TERMS = (
    "adult-x camgirl camgirls casino casinos cialis hentai keygen link-farm milf porn porno pornography sportsbook "
    "viagra warez x-rated xxx"
).split()
# Terms that suggest such sites, or advertising and tracking hosts, but also have legitimate uses.
SUGGESTIVE_TERMS = (
    "ads adserver adult affiliate backlinks bet bets betting cams crack erotic escort escorts gambling jackpot "
    "lottery nude nudes payday pharmacy pills poker popunder replica roulette sex sexy slots spam torrent"
).split()
# Common words that only affect the verdict in combination with a suggestive term.
WEAK_TERMS = "bonus cash cheap click farm free girls hot loans prize track tracker tracking win".split()

_HOST_AND_PATH = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def _default_weights() -> dict[str, float]:
    return dict.fromkeys(SUGGESTIVE_TERMS, 0.875) | dict.fromkeys(WEAK_TERMS, 0.125)


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocks URLs with any ``strict`` term, or at least ``min_soft`` distinct ``soft`` terms of total weight >= 1."""

    strict: frozenset[str] = frozenset(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=_default_weights)
    min_soft: int = 2


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Classify each full ``url`` and add these columns:

    - ``host``: from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased;
    - ``path``: from the end of the host up to ``?`` or ``#``;
    - ``rule``: the host and path of the longest matching rule, or null. Ties go to the longer host, and
      block takes precedence over allow for the same host and path;
    - ``verdict``: ``allow`` or ``block``, from that rule or, if none matches, from the vocabulary;
    - ``strict_hits`` and ``soft_hits``: the matched terms, sorted and deduplicated;
    - ``soft_weight``: the total weight of ``soft_hits``.

    Terms are matched against the percent-decoded URL, with case and separators normalized. A match must not be
    adjacent to a letter. A null URL, or one without ``://``, has an empty host and path; a null URL also matches
    no terms and is allowed. Rules and terms are limited to 32 million characters in total.
    """
    schema = (
        "host string, path string, rule string, verdict string, "
        "strict_hits array<string>, soft_hits array<string>, soft_weight double"
    )
    return with_arrow_columns(
        pages,
        to_valid_utf8("url"),
        _UrlClassifier(list(rules), vocabulary).judge,
        schema,
    )


def _normalize_text(text: str) -> str:
    return _SEPARATORS.sub("-", text.lower())


class _UrlClassifier:
    def __init__(self, rules: list[Rule], vocabulary: UrlVocabulary):
        patterns = [rule.host + rule.path for rule in rules] + [
            *vocabulary.strict,
            *vocabulary.soft,
        ]
        if sum(map(len, patterns)) > MAX_LIST_CHARS:
            raise ValueError("the rules and terms are too large to broadcast")
        self._vocabulary = vocabulary
        self._verdicts: dict[str, dict[str, str]] = {}
        for rule in sorted(rules, key=lambda rule: rule.verdict == BLOCK):
            self._verdicts.setdefault(rule.host.encode().lower().decode(), {})[
                rule.path
            ] = rule.verdict
        self._most_labels = max(
            (host.count(".") + 1 for host in self._verdicts), default=0
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self._vocabulary.soft, *sorted(self._vocabulary.strict)):
            automaton.add_word(
                _normalize_text(term), (term, len(_normalize_text(term)))
            )
        automaton.make_automaton()
        return automaton

    def judge(self, urls: pa.Array) -> tuple:
        parts = pc.extract_regex(urls, _HOST_AND_PATH)
        hosts = pc.ascii_lower(pc.struct_field(parts, "host")).fill_null("")
        paths = pc.struct_field(parts, "path").fill_null("")
        results = map(
            self._judge_one,
            urls.fill_null("").to_pylist(),
            hosts.to_pylist(),
            paths.to_pylist(),
        )
        return hosts, paths, *zip(*results)

    def _judge_one(self, url: str, host: str, path: str) -> tuple:
        terms = self._terms_in(url)
        vocabulary = self._vocabulary
        strict_hits = sorted(terms & vocabulary.strict)
        soft_hits = sorted(terms - vocabulary.strict)
        soft_weight = float(sum(vocabulary.soft[term] for term in soft_hits))
        rule, verdict = self._longest_rule(host, path)
        if rule is None:
            verdict = (
                BLOCK
                if strict_hits
                or (len(soft_hits) >= vocabulary.min_soft and soft_weight >= 1)
                else ALLOW
            )
        return rule, verdict, strict_hits, soft_hits, soft_weight

    def _terms_in(self, url: str) -> set[str]:
        if not self._automaton:
            return set()
        text = f"-{_normalize_text(unquote(url))}-"
        matches = self._automaton.iter(text, 1, len(text) - 1)
        return {
            term
            for end, (term, length) in matches
            if not (text[end - length].isalpha() or text[end + 1].isalpha())
        }

    def _longest_rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", self._most_labels)
        matching_rules = (
            (domain + prefix, verdict)
            for domain in (".".join(labels[start:]) for start in range(len(labels)))
            for prefix, verdict in self._verdicts.get(domain, {}).items()
            if path.startswith(prefix)
        )
        return max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None))
