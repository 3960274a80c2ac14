"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

TEXT_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE triple IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1)
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeated WHERE doc_id = split.doc_id)
               AS n_repeat_words
    FROM split
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counted
"""

EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS partner
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
    UNION ALL
    SELECT doc_id, coalesce(array_to_string(words, ' '), '') FROM split WHERE len(words) < 5
), bags AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM shingles GROUP BY doc_id, shingle
), overlap AS (
    SELECT a.doc_id, b.doc_id AS partner, a.size + b.size AS sizes,
           sum(least(a.weight, b.weight)) AS shared
    FROM bags a JOIN bags b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    FROM overlap WHERE 5 * shared >= 4 * (sizes - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, min(other) AS class_id, min(other) = doc_id AS kept FROM reached GROUP BY doc_id
"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORD_OCCURRENCES = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '[A-Za-zÀ-ÿ]+')) AS word FROM documents
"""

# Spelling groups over an occurrences table. Similar words are matched by single-letter deletion.
SPELLING_GROUPS = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word < b.word
    UNION SELECT a.word, b.word FROM shortened a JOIN words b ON a.rest = b.word
), rivals AS (
    SELECT near.word, count(*) AS n_near, max(n) AS rival_n,
           first(other ORDER BY n DESC, other) AS rival
    FROM (FROM pairs UNION ALL SELECT other, word FROM pairs) near
    JOIN words ON words.word = near.other GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN rival_n >= 5 * n THEN rival END AS form,
           CASE WHEN rival_n >= 5 * n THEN rival_n END AS form_n
    FROM words LEFT JOIN rivals USING (word)
), chains(word, reached, steps) AS (
    SELECT word, word, 0 FROM forms
    UNION ALL
    SELECT chains.word, form, steps + 1 FROM chains JOIN forms ON forms.word = reached
    WHERE form IS NOT NULL
)
SELECT word, form, root, n, n_near, form_n
FROM (SELECT word, arg_max(reached, steps) AS root FROM chains GROUP BY word)
JOIN forms USING (word)
"""

SPELLING_VARIANTS = f"WITH occurrences AS ({WORD_OCCURRENCES}) FROM ({SPELLING_GROUPS})"

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_extract_all({_LOWERED}, '[^.,;:!?\x0A-\x0D]+')) AS piece
          FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest(flatten(list_transform(words, lambda word, i: [
                     word, word || ' ' || words[i + 1],
                     word || ' ' || words[i + 1] || ' ' || words[i + 2]]))) AS phrase
          FROM pieces)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 10
), around AS (
    SELECT lang, phrase, max(f) AS most
    FROM (SELECT lang, f,
                 unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase
          FROM candidates WHERE len(words) = 3)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[1:k], ' ') AS head,
           array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM candidates LEFT JOIN around USING (lang, phrase)
          WHERE 100 * coalesce(most, 0) < 50 * f)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
           (1000000::HUGEINT * a * a // (heads.f::HUGEINT * rests.f))::BIGINT AS score
    FROM cuts JOIN counts heads ON heads.lang = cuts.lang AND heads.phrase = head
              JOIN counts rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), sizes AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang) QUALIFY rank <= 2000
"""
