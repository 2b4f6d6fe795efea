"""Exhaustive-search reference implementation for testing the conversation repair operator."""

import functools
import hashlib
import itertools
import re


def find_reference_violations(rows):
    violations = []
    for i, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return violations


def reference_repair(rows):
    """Return the repair report for one conversation's (turn, role, text) rows, without its id."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    violations = find_reference_violations(rows)

    @functools.cache
    def find_best_edits(i, state, n_inserts):
        """Find the lowest-cost edits; only the last three emitted role initials limit the rest."""
        if not re.fullmatch("s?(ua)*u?|aua", state):
            return []
        candidates = []
        if i == len(rows) and re.fullmatch("|.*ua", state):
            candidates.append((0, "", ()))
        edits = [("I", 3, role, "") for role in ("user", "assistant") if n_inserts < 3]
        if i < len(rows):
            _, original_role, text = rows[i]
            penalty = 3 * (violations[i] == "truncated")
            edits.append(("D", 4, None, None))
            if violations[i] not in ("blank", "duplicate"):
                edits += [
                    ("R", 3 + penalty, role, text) for role in ("user", "assistant")
                ]
                edits += [("K", penalty, original_role, text)] if original_role else []
        for op, cost, role, text in edits:
            next_state, lines = state, ()
            if role:
                if state == "aua" and role[0] != "u":
                    continue
                next_state = (state + role[0])[-3:]
                lines = (f"{role}:{text}",)
            next_args = (
                (i, next_state, n_inserts + 1) if op == "I" else (i + 1, next_state, 0)
            )
            for suffix in find_best_edits(*next_args):
                candidates.append((cost + suffix[0], op + suffix[1], lines + suffix[2]))
        return sorted(candidates)[:1]

    ((cost, edit_script, lines),) = find_best_edits(0, "", 0)
    turns = {row[0] for row in rows} - {None}
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [(row[1] or " ")[0] for row in rows]
    bad_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)
    )
    counts = [
        violations.count(violation) for violation in ("blank", "duplicate", "truncated")
    ]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return n_missing_turns, *counts, bad_transitions, cost, edit_script, digest
