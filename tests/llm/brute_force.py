"""Pure-Python reference implementations of the corpus operators, using lists of ``(doc_id, text)``."""

import base64
import hashlib
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations
from operator import add
from statistics import median_low

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def search_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def dedup_lines(docs, max_edits, min_chars):
    """Deduplicate lines and return ``(doc_id, text, n_lines, n_exact, n_near)`` rows. Ids must be unique."""
    seen, result = set(), []
    for doc_id, text in sorted(docs):
        output_lines, counts = [], Counter()
        for line in text.split("\n"):
            candidates = [
                seen_line
                for seen_line in seen
                if min(len(line), len(seen_line)) >= min_chars
            ]
            if not words(line):
                kind = "blank"
            elif line in seen:
                kind = "exact"
            elif any(
                abs(len(line) - len(x)) <= max_edits
                and levenshtein(line, x) <= max_edits
                for x in candidates
            ):
                kind = "near"
            else:
                kind = "new"
            counts[kind] += 1
            output_lines += [line] * (kind in ("blank", "new"))
            seen |= {line} if words(line) else set()
        result.append(
            (
                doc_id,
                "\n".join(output_lines),
                counts.total() - counts["blank"],
                counts["exact"],
                counts["near"],
            )
        )
    return result


def remove_repeats(docs, width, keep_first):
    """Remove duplicate byte windows and return ``(doc_id, spans, kept)`` rows. Ids must be unique."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in sorted(docs)]
    counts = Counter(
        data[i : i + width]
        for _, data in encoded_docs
        for i in range(len(data) - width + 1)
    )
    seen, result = set(), []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            window = data[i : i + width]
            if counts[window] > 1:
                if window in seen or not keep_first:
                    removal_mask[i : i + width] = b"\1" * width
                seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def base_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def archive_records(pages, min_revisit_bytes=0):
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for rows whose last field is HTML."""
    payloads = {page_id: (html or "").encode() for page_id, *_, html in pages}
    records = []
    for page_id, payload in sorted(payloads.items()):
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        kind = (
            ("revisit", canonical_id)
            if canonical_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *kind,
            )
        )
    return records


def similar_pairs(docs, threshold=0.8, width=5):
    """Return the Jaccard similarity of each document pair that meets ``threshold``. Ids must be unique."""
    shingles = {}
    for doc_id, text in sorted(docs):
        if doc_words := words((text or "").lower()):
            shingles[doc_id] = {
                tuple(doc_words[i : i + width])
                for i in range(max(len(doc_words) - width + 1, 1))
            }
    pairs = {}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if min(len(left), len(right)) / max(len(left), len(right)) >= threshold:
            overlap = len(left & right)
            if (jaccard := overlap / (len(left) + len(right) - overlap)) >= threshold:
                pairs[left_id, right_id] = jaccard
    return pairs


def duplicate_classes(docs, **similarity_kwargs):
    """Cluster near duplicates into connected components and return ``(doc_id, class_id, n_links)`` rows."""
    neighbours = defaultdict(set)
    for left_id, right_id in similar_pairs(docs, **similarity_kwargs):
        neighbours[left_id].add(right_id)
        neighbours[right_id].add(left_id)
    class_ids = {}
    for root_id, _ in sorted(docs):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in class_ids:
                class_ids[doc_id] = root_id
                stack.extend(neighbours[doc_id])
    return sorted(
        (doc_id, root_id, len(neighbours[doc_id]))
        for doc_id, root_id in class_ids.items()
    )


def tokens(text):
    return [*words((text or "").translate(_TO_LOWER)), None]


def laplace_scores(docs, is_held_out):
    """Score documents with a Laplace-smoothed unigram model.

    Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)`` rows.
    """
    train_counts = Counter(
        token
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for token in tokens(text)
    )
    total, result = train_counts.total(), []
    for doc_id, text in sorted(docs):
        token_counts = [train_counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        result.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    return result


def phrase_matches(doc_words, phrase, slop):
    """Yield the earliest matching word positions for each start position where the phrase matches within ``slop``."""
    for start in range(len(doc_words)):
        positions = []
        for i in range(start, min(start + len(phrase) + slop, len(doc_words))):
            if len(positions) < len(phrase) and doc_words[i] == phrase[len(positions)]:
                positions.append(i)
        if len(positions) == len(phrase) and positions[0] == start:
            yield tuple(positions)


def contamination(docs, items, width=10):
    """Return each document's n-gram overlap with the benchmark as ``(doc_id, n_words, n_hit, items)``."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        terms = search_words(text)
        for i in range(max(len(terms) - width + 1, bool(terms))):
            ngram_index[tuple(terms[i : i + width])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    result = []
    for doc_id, text in docs:
        terms = search_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for i in range(len(terms) - length + 1):
                if (ngram := tuple(terms[i : i + length])) in ngram_index:
                    matched_positions.update(range(i, i + length))
                    matched_items |= ngram_index[ngram]
        result.append(
            (
                doc_id,
                len(terms),
                len(matched_positions),
                tuple(sorted(map(str, matched_items - {None}))),
            )
        )
    return result


def filter_valid_vectors(records):
    """Return one ``(vec_id, vector, label)`` row per id, dropping nulls and empty or non-finite vectors."""
    complete_rows = [
        row for row in records if None not in row and row[1] and None not in row[1]
    ]
    finite_rows = [row for row in complete_rows if all(map(math.isfinite, row[1]))]
    return sorted({row[0]: row for row in sorted(finite_rows, reverse=True)}.values())


def rank_by_dot_product(vec_id, vector, records):
    """Return ``(score, vec_id, label)`` for all other vectors of the same dimension, highest score first."""

    def dot_product(other):
        return reduce(add, (a * b for a, b in zip(vector, other)))

    candidates = [
        row for row in records if row[0] != vec_id and len(row[1]) == len(vector)
    ]
    return sorted(
        ((dot_product(other), key, label) for key, other, label in candidates),
        key=lambda row: (-row[0], row[1]),
    )


def nearest_neighbours(records, is_query, k):
    valid_rows = [
        row
        for row in filter_valid_vectors([(*row[:2], 0) for row in records])
        if any(row[1])
    ]
    return [
        (vec_id, rank, neighbour_id, score)
        for vec_id, vector, _ in valid_rows
        if is_query(vec_id)
        for rank, (score, neighbour_id, _) in enumerate(
            rank_by_dot_product(vec_id, vector, valid_rows)[:k], 1
        )
    ]


def hard_negatives(records, is_anchor, n_positives=5, n_negatives=5, low=80, high=100):
    quantized = [
        (key, [math.floor(256 * x) for x in vector], label)
        for key, vector, label in filter_valid_vectors(records)
    ]
    triplets = []
    for vec_id, vector, label in (row for row in quantized if is_anchor(row[0])):
        ranked = rank_by_dot_product(vec_id, vector, quantized)
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == label][
            :n_positives
        ]:
            negatives = [
                row
                for row in ranked
                if row[2] != label
                and low * pos_score <= 100 * row[0] <= high * pos_score
            ]
            triplets += [
                (vec_id, pos_id, n, row[1], pos_score, row[0])
                for n, row in enumerate(negatives[:n_negatives], 1)
            ]
    return sorted(triplets)


def bm25_top_k(docs, items, k=10, k1_tenths=8, b_percent=90):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_tfs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_tfs for term in tf)
    n_terms = sum(tf.total() for _, tf in doc_tfs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_tfs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(query_terms, tf):
        norm = 100 - b_percent + b_percent * tf.total() * len(doc_tfs) // n_terms
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * norm))
            for term in query_terms & set(tf)
        )

    ranking = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term for key, text in items if key == item_id for term in tokenize(text)
        }
        top_k = sorted(
            (-score(query_terms, tf), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf in doc_tfs
        )[:k]
        ranking += [
            (item_id, rank, row[3], -row[0])
            for rank, row in enumerate(top_k, 1)
            if row[0]
        ]
    return ranking


def _histograms(text):
    """Return character-class and word histograms. Symbol-only words and consecutive repeats each get their own bin."""
    classes = {
        " \t\n\v\f\r": "space",
        "#*$%&|<>": "markup",
        "!?¡¿": "emphasis",
        "\ufffd": "C",
    }

    def classify_char(char):
        category = unicodedata.category(char)
        fallback = (
            category
            if category in ("Ll", "Lu")
            else {"M": "L", "Z": "P"}.get(category[0], category[0])
        )
        return next(
            (name for members, name in classes.items() if char in members), fallback
        )

    terms = words(text)
    normalized = [
        " " if a == b else b.lower() if any(map(str.isalnum, b)) else ""
        for a, b in zip([None, *terms], terms)
    ]
    return Counter(map(classify_char, text)), Counter(normalized)


def _jensen_shannon(a, b):
    probs = [(a[key] / sum(a.values()), b[key] / sum(b.values())) for key in {*a, *b}]
    return math.sqrt(
        max(
            sum(x * math.log2(2 * x / sum(pair)) for pair in probs for x in pair if x)
            / 2,
            0,
        )
    )


def language_profile_distances(texts):
    """Return each text's character and word Jensen-Shannon distances from a reference profile built from ``texts``.

    Every text must contain at least one word.
    """
    histograms = [_histograms(text) for text in texts]
    valid = [pair for pair, text in zip(histograms, texts) if not base_counts(text)[-1]]
    char_totals, word_totals = (sum(counters, Counter()) for counters in zip(*valid))
    char_profile = Counter(
        {
            c: median_low(round(1000 * hist[c] / hist.total()) for hist, _ in valid)
            for c in char_totals
        }
    )
    word_bins = [
        "",
        " ",
        *sorted(
            set(word_totals) - {"", " "}, key=lambda word: (-word_totals[word], word)
        )[:11],
    ]

    def bin_words(counts):
        return Counter(
            word if word in word_bins else None for word in counts.elements()
        )

    return [
        (
            _jensen_shannon(a, char_profile),
            _jensen_shannon(bin_words(b), bin_words(word_totals)),
        )
        for a, b in histograms
    ]
