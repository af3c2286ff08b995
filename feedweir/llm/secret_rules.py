"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A regex, valid in both Python and RE2, whose capture `group` contains the secret.

    Matching is leftmost and non-overlapping. Matches whose secret is shorter than `min_length`
    are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier derived from the rule's definition, so any change triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (match start, match end, secret start, secret end) as code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield *match.span(), *match.span(self.group)


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Published key and token formats, and credentials in URLs and HTTP headers.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-[^-])*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", min_length=16, group=1
    ),
    SecretRule(
        "url_password", r"://[\w.%+-]+:([\w.%+!$&*=~-]+)@", min_length=6, group=1
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
