"""Brute-force reference implementations that share no code with the operators under test."""

import math
import re
from collections import Counter, defaultdict

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def every_run(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run by comparing the text with its shifted copies."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    smallest_period = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], codes[period:] == codes[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).T
        is_long = ends - starts + period >= max(min_words, min_repeats * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            smallest_period.setdefault((start, end - start + period), period)
    runs = [
        (start, length, period) for (start, length), period in smallest_period.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def without_repeated_windows(rows, window=20):
    """Return (doc_id, word count, removed word count, deduplicated text) for each row."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append((doc_id, len(words), len(removed), " ".join(remaining_words)))
    return results


def mine_hard_negative_triples(
    rows, is_anchor, positives=5, negatives=5, min_percent=80
):
    """Mine triples from (id, vector, label) rows by scoring all pairs in integer arithmetic."""
    valid_rows = [
        (vec_id, [math.floor(256 * value) for value in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    triples = []
    for index, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if not is_anchor(anchor_id):
            continue
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in valid_rows[:index] + valid_rows[index + 1 :]
        ]
        scored.sort(key=lambda pair: (-pair[0], pair[1]))
        for pos_score, positive_id, _ in [pair for pair in scored if pair[2]][
            :positives
        ]:
            candidates = [
                (vec_id, pos_score, score)
                for score, vec_id, same_label in scored
                if not same_label
                and min_percent * pos_score <= 100 * score <= 100 * pos_score
            ]
            for rank, negative in enumerate(candidates[:negatives], 1):
                triples.append((anchor_id, positive_id, rank, *negative))
    return triples


def build_question_template(text, numbers, units, openers):
    """Tokenise the text into (shape, word) pairs, assuming each slot is a single word."""

    def get_shape(word):
        if word.isdigit() or word.lower() in numbers:
            return "<number>"
        if word.lower() in units:
            return "<unit>"
        return (
            "<name>" if word.istitle() and word.lower() not in openers else word.upper()
        )

    return [
        (get_shape(word), word.upper())
        for word in re.findall(r"[0-9]+|[A-Za-z]+", text)
    ]


def count_covered_tokens(item, text, is_literal):
    """Count item template tokens covered by alignments with a text template, by word or shape."""
    width = 8 if len(item) >= 16 else 5
    covered = set()
    is_fixed = [is_literal or shape == word for shape, word in item]

    def get_match_mask(shift):
        pairs = enumerate(item, shift)
        return [
            0 <= n < len(text) and text[n][is_literal] == tok[is_literal]
            for n, tok in pairs
        ]

    def match_windows(shift, size):
        mask = get_match_mask(shift)
        starts = range(len(item) - size + 1)
        return [
            range(start, start + size)
            for start in starts
            if all(mask[start : start + size])
        ]

    seed_shifts = [
        shift
        for shift in range(-len(item), len(text))
        if any(
            3 * sum(is_fixed[n] for n in span) >= width
            for span in match_windows(shift, width)
        )
    ]
    offsets = [-1, 0, 1] if is_literal else [0]
    for shift in {n + offset for n in seed_shifts for offset in offsets}:
        mask = [True, *get_match_mask(shift), True]
        positions = [
            n for n in range(len(item)) if mask[n + 1] and (mask[n] or mask[n + 2])
        ]
        slots = {
            (shape, word, text[n + shift][1])
            for n, (shape, word) in enumerate(item)
            if shape != word and 0 <= n + shift < len(text)
            if any(n + offset in positions for offset in offsets)
        }
        old_values = {before for _, before, _ in slots}
        new_values = {
            (after, shape == "<number>" and before) for shape, before, after in slots
        }
        if min(len(old_values), len(new_values)) >= 0.9 * len(slots):
            covered.update(positions)
        elif is_literal:
            covered.update(*match_windows(shift, 8))
    return len(covered)


def score_clause_hits(classes):
    """Sum hit weights by kind for a clause, scanning backwards from each of its word classes."""

    def follows(pos, trigger, lookback, barriers=()):
        for prev_pos in reversed(range(pos)):
            if tags[prev_pos] & {trigger}:
                return True
            lookback -= "word" in tags[prev_pos]
            if not lookback or tags[prev_pos] & {"pause", *barriers}:
                break
        return False

    tags = [{name} for name in classes]
    hits = Counter()
    is_reported = False
    for pos, name in enumerate(classes):
        is_targeted = follows(pos, "target", 4, ["speaker"])
        kind = None
        if name == "reporter":
            is_first_person = follows(pos, "speaker", 2, ["reporter", "bystander"])
            is_reported = not is_first_person
        elif name == "insult":
            is_intensified = pos > 0 and classes[pos - 1] in ("insult", "intensifier")
            kind, weight = ("aimed", 3) if is_targeted else ("plain", 1)
            weight *= 1.5 if is_intensified else 1
        elif name == "harm" and not follows(pos, "intent", 3):
            tags[pos] = {"word"}
        elif name == "harm" and not is_targeted:
            tags[pos] = {"threat"}
        elif (
            name == "harm"
            or name == "target"
            and follows(pos, "threat", 3, ["speaker", "hit"])
        ):
            tags[pos], kind, weight = {"target", "hit"}, "threatening", 5
        elif name == "target":
            tags[pos].add("bystander")
        if kind and follows(pos, "negator", 3):
            kind, weight = "negated", weight * 0.1
        if kind and (is_reported or classes[:pos].count("quote") % 2):
            kind, weight = "reported", weight * 0.15
        if kind:
            hits[kind] += weight
    return hits


def dawid_skene(votes, steps=300):
    """Estimate P(document is good) for each row of votes (0 bad, 1 good, 2 abstain, or None)."""
    p_good = [
        (row.count(1) + 0.1) / (row.count(0) + row.count(1) + 0.2) for row in votes
    ]
    for _ in range(steps):
        soft_counts = defaultdict(float)
        for row, prob in zip(votes, p_good):
            for labeller, vote in enumerate(row):
                for true_label, weight in [(0, 1 - prob), (1, prob)] * (
                    vote is not None
                ):
                    soft_counts[labeller, true_label, vote] += weight
                    soft_counts[labeller, true_label] += weight
        priors = [len(votes) - sum(p_good) + 1, sum(p_good) + 1]
        joint = {
            row: [
                priors[true_label]
                * math.prod(
                    (
                        soft_counts[n, true_label, vote]
                        + (0.25 if vote == 1 - true_label else 1)
                    )
                    / (soft_counts[n, true_label] + 2.25)
                    for n, vote in enumerate(row)
                    if vote is not None
                )
                for true_label in (0, 1)
            ]
            for row in set(votes)
        }
        p_good = [joint[row][1] / sum(joint[row]) for row in votes]
    return p_good


def compute_domain_posteriors(labelled, domains, texts):
    """Apply tempered naive Bayes fitted on (text, domain) pairs, smoothed by pooled frequencies."""
    counts = {domain: Counter() for domain in domains}
    for text, domain in labelled:
        counts[domain].update(text.split())
    pooled = sum(counts.values(), Counter())
    posteriors = []
    for words in map(str.split, texts):
        scores = []
        for domain, tf in counts.items():
            ratios = (
                tf[w] / tf.total() * pooled.total() / pooled[w]
                for w in words
                if pooled[w]
            )
            evidence = sum(math.log(0.9 * ratio + 0.1) for ratio in ratios) / math.sqrt(
                len(words)
            )
            scores.append(
                math.exp(evidence) * [label for _, label in labelled].count(domain)
            )
        posteriors.append([score / sum(scores) for score in scores])
    return np.array(posteriors)


def projected_rates(posteriors, tokens, weights, steps=5000):
    """Fit nonnegative rates to domain token targets by projected gradient on the squared error."""
    domain_tokens = posteriors.T @ tokens
    rates = np.ones(len(tokens))
    targets = np.array(weights) / sum(weights) * tokens.sum()
    for _ in range(steps):
        residuals = (posteriors.T @ (tokens * rates) - targets) / domain_tokens
        rates = np.maximum(rates - posteriors @ residuals, 0)
    return rates
