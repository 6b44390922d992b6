"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the tables.

Each constant states what one job returns, and the tests compare it with the
Spark job.  Both use the same word lists and cleaning patterns.  DuckDB's regular expressions are RE2:
there is no look-behind (the address pattern does not need one, since RE2
takes the leftmost match) and ``lower`` drops the dot of U+0130, so that letter
is first spelled out as 'i' plus a combining dot, as Java and Python lower it.
"""

from __future__ import annotations

# The 29 characters Python treats as white space, as an RE2 character-class body.
W = "\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
NUMBER = "^[+-]?(\\d+(_\\d+)*(\\.(\\d+(_\\d+)*)?)?|\\.\\d+(_\\d+)*)(e[+-]?\\d+(_\\d+)*)?$"
POSITIVE = "'spam','phishing','phish','1','yes','true','y','positive','1.0'"
NEGATIVE = "'ham','safe','legitimate','0','no','false','n','negative','0.0'"
STOP = (
    "'a','an','the','and','or','but','for','on','at','to','in','is','it','of','with','without','by',"
    "'from','up','down','off','over','under','etc','i','you','we','they','them','me','him','her','our',"
    "'my','your','their','his','its','am','are','was','were','be','been','being','have','has','had',"
    "'do','does','did','will','would','could','should','may','might','must','shall','can','yes','no',"
    "'so','too'"
)


def _lower(col: str) -> str:
    return f"lower(replace({col}, chr(304), 'i' || chr(775)))"


def corpus_clean(col: str) -> str:
    t = _lower(f"coalesce({col}, '')")
    t = f"regexp_replace({t}, '(?:http|www)[^{W}]+', '', 'g')"
    t = f"regexp_replace({t}, '<[^>\\n]*>', '', 'g')"
    t = f"regexp_replace({t}, '[^{W}]*@[^{W}]*[{W}]?', '', 'g')"
    t = f"regexp_replace({t}, '[^a-z{W}]', '', 'g')"
    return f"trim(regexp_replace({t}, '[{W}]+', ' ', 'g'))"


def scoring_clean(col: str) -> str:
    t = f"regexp_replace({_lower(col)}, '<[^>]+>', ' ', 'g')"
    t = f"regexp_replace({t}, '(?:https?://|www\\.)[^{W}]+', ' url token ', 'g')"
    return f"trim(regexp_replace({t}, '[^a-z]+', ' ', 'g'))"


def label_key(col: str) -> str:
    return f"regexp_replace(lower({col}), '^[{W}]+|[{W}]+$', '', 'g')"


def label_of(col: str) -> str:
    k = label_key(col)
    d = f"TRY_CAST(replace({k}, '_', '') AS DOUBLE)"
    return (
        f"(CASE WHEN {k} IN ({POSITIVE}) THEN 1 WHEN {k} IN ({NEGATIVE}) THEN 0 "
        f"WHEN regexp_matches({k}, '{NUMBER}') THEN "
        f"(CASE WHEN {d} >= -9223372036854775808.0 AND {d} < 9223372036854775808.0 "
        f"THEN CAST(trunc({d}) AS BIGINT) ELSE 0 END) ELSE 0 END)::BIGINT"
    )


def rule_of(col: str) -> str:
    k = label_key(col)
    return (
        f"(CASE WHEN {k} IN ({POSITIVE}) THEN 'positive_word' WHEN {k} IN ({NEGATIVE}) THEN 'negative_word' "
        f"WHEN regexp_matches({k}, '{NUMBER}') THEN 'number' ELSE 'fallback' END)"
    )


def not_blank(col: str) -> str:
    return f"({col} IS NOT NULL AND regexp_matches({col}, '[^{W}]'))"


LABEL = label_of("category")
CLEAN = corpus_clean("body")

PREPARED = f"""prepared AS (
  SELECT row_number() OVER () AS rid, msg_id, ingested_at, mailbox, body, {LABEL} AS label,
    {CLEAN} AS cleaned_text
  FROM mail_messages),
measured AS (
  SELECT *, length(cleaned_text)::BIGINT AS text_length,
    (CASE WHEN cleaned_text = '' THEN 0 ELSE len(string_split(cleaned_text, ' ')) END)::BIGINT AS word_count
  FROM prepared)"""

TOKENS = f"""{PREPARED},
split AS (SELECT rid, msg_id, ingested_at, mailbox, label, string_split(cleaned_text, ' ') AS toks FROM prepared),
tokens AS (
  SELECT rid, msg_id, ingested_at, mailbox, label, unnest(toks) AS word,
    (unnest(range(len(toks))))::INTEGER AS pos FROM split),
content AS (SELECT * FROM tokens WHERE length(word) > 2 AND word NOT IN ({STOP}))"""

LABEL_COUNTS_SQL = f"""
SELECT {LABEL} AS label, count(*)::BIGINT AS n FROM mail_messages GROUP BY 1 ORDER BY n DESC, label"""

DISTINCT_LABELS_SQL = """
WITH r AS (SELECT category, row_number() OVER (ORDER BY ingested_at, msg_id) AS rn FROM mail_messages)
SELECT category AS raw_label, (row_number() OVER (ORDER BY min(rn)))::BIGINT AS seen_rank
FROM r GROUP BY category ORDER BY seen_rank"""

CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT {LABEL} AS label, count(*) AS n FROM mail_messages GROUP BY 1
           UNION ALL SELECT 0, 0 UNION ALL SELECT 1, 0),
g AS (SELECT label, sum(n)::BIGINT AS n FROM c GROUP BY label)
SELECT label, CASE label WHEN 0 THEN 'safe' WHEN 1 THEN 'phishing' ELSE 'other' END AS class_name, n,
  CASE WHEN sum(n) OVER () > 0 THEN 100.0 * n / sum(n) OVER () END AS pct
FROM g ORDER BY label"""

LABEL_MAPPING_AUDIT_SQL = f"""
SELECT category AS raw_label, {LABEL} AS label, {rule_of('category')} AS rule, count(*)::BIGINT AS n
FROM mail_messages GROUP BY category"""

UNMAPPED_LABELS_SQL = f"""
SELECT category AS raw_label, count(*)::BIGINT AS n FROM mail_messages
WHERE category IS NOT NULL AND {rule_of('category')} = 'fallback'
GROUP BY category ORDER BY n DESC, raw_label"""

OUT_OF_RANGE_LABELS_SQL = f"""
SELECT msg_id, category AS raw_label, {LABEL} AS label FROM mail_messages WHERE {LABEL} NOT IN (0, 1)"""

NORMALIZE_LABELS_SQL = f"""SELECT msg_id, category AS raw_label, {LABEL} AS label FROM mail_messages"""

CLASS_DISTRIBUTION_BY_MAILBOX_SQL = f"""
WITH c AS (SELECT mailbox, {LABEL} AS label, count(*)::BIGINT AS n FROM mail_messages GROUP BY 1, 2)
SELECT mailbox, label, n, 100.0 * n / sum(n) OVER (PARTITION BY mailbox) AS pct FROM c"""

LABEL_SPELLINGS_BY_MAILBOX_SQL = f"""
SELECT mailbox, category AS raw_label, {LABEL} AS label, count(*)::BIGINT AS n
FROM mail_messages GROUP BY mailbox, category"""

CLEAN_CORPUS_TEXT_SQL = f"""SELECT msg_id, {CLEAN} AS cleaned_text FROM mail_messages"""

TEXT_MEASURES_SQL = f"""WITH {PREPARED} SELECT msg_id, text_length, word_count FROM measured"""

TRAINING_SET_SQL = f"""WITH {PREPARED} SELECT cleaned_text AS text, label FROM prepared"""

CLASS_ROWS_SQL = f"""WITH {PREPARED}
SELECT msg_id, body AS text, label, cleaned_text, text_length, word_count FROM measured WHERE label = 1"""

AVG_LENGTH_BY_CLASS_SQL = f"""WITH {PREPARED}
SELECT label, avg(text_length) AS avg_length FROM measured GROUP BY label"""

CLASS_CORPUS_SQL = f"""WITH {PREPARED},
c AS (SELECT label, count(*) AS n_docs, sum(text_length) AS chars, count(*) FILTER (WHERE text_length > 0) AS ne
      FROM measured GROUP BY label)
SELECT label, n_docs::BIGINT AS n_docs, greatest(chars + ne - 1, 0)::BIGINT AS n_chars,
  greatest(chars + ne - 1, 0) >= 10 AS has_text FROM c"""

CONTENT_TOKENS_SQL = f"""WITH {TOKENS} SELECT msg_id, label, pos, word FROM content"""

WORD_FREQUENCIES_SQL = f"""WITH {TOKENS}
SELECT word, count(*)::BIGINT AS n FROM content WHERE label = 1 GROUP BY word"""

TOP_WORDS_SQL = f"""WITH {TOKENS},
w AS (SELECT word, count(*) AS n, min((ingested_at, msg_id, pos)) AS first_seen
      FROM content WHERE label = 1 GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, first_seen))::INTEGER AS rank, word, n::BIGINT AS n
FROM w ORDER BY rank LIMIT 20"""

TOP_WORDS_PER_CLASS_SQL = f"""WITH {TOKENS},
w AS (SELECT label, word, count(*) AS n, min((ingested_at, msg_id, pos)) AS first_seen
      FROM content GROUP BY label, word),
r AS (SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, first_seen))::INTEGER AS rank,
        word, n::BIGINT AS n FROM w)
SELECT * FROM r WHERE rank <= 20"""

TOP_WORDS_BY_MAILBOX_SQL = f"""WITH {TOKENS},
w AS (SELECT mailbox, word, count(*) AS n FROM content WHERE label = 1 GROUP BY mailbox, word),
r AS (SELECT mailbox, (row_number() OVER (PARTITION BY mailbox ORDER BY n DESC, word))::INTEGER AS rank,
        word, n::BIGINT AS n FROM w)
SELECT * FROM r WHERE rank <= 10"""

PAIRS = f"""{TOKENS},
nexts AS (SELECT label, word AS first, lead(word) OVER (PARTITION BY rid ORDER BY pos) AS second FROM tokens),
pairs AS (SELECT label, first, second FROM nexts
          WHERE second IS NOT NULL AND first <> '' AND first NOT IN ({STOP}) AND second NOT IN ({STOP}))"""

TOP_BIGRAMS_PER_CLASS_SQL = f"""WITH {PAIRS},
c AS (SELECT label, first, second, count(*) AS n FROM pairs GROUP BY label, first, second),
r AS (SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, first, second))::INTEGER AS rank,
        first, second, n::BIGINT AS n FROM c)
SELECT * FROM r WHERE rank <= 20"""

VOCABULARY_SIZE_BY_CLASS_SQL = f"""WITH {TOKENS}
SELECT label, count(*)::BIGINT AS n_tokens, count(DISTINCT word)::BIGINT AS n_words FROM content GROUP BY label"""

EDA_SUMMARY_SQL = f"""WITH {TOKENS},
w AS (SELECT word, count(*) AS n, min((ingested_at, msg_id, pos)) AS first_seen
      FROM content WHERE label = 1 GROUP BY word),
top AS (SELECT word, row_number() OVER (ORDER BY n DESC, first_seen) AS rank FROM w ORDER BY rank LIMIT 5),
s AS (SELECT count(*)::BIGINT AS total,
        count(*) FILTER (WHERE label = 1)::BIGINT AS n_phishing,
        count(*) FILTER (WHERE label = 0)::BIGINT AS n_safe,
        count(*) FILTER (WHERE label NOT IN (0, 1))::BIGINT AS n_other,
        avg(length(cleaned_text)) FILTER (WHERE label = 1) AS avg_phishing_length,
        avg(length(cleaned_text)) FILTER (WHERE label = 0) AS avg_safe_length
      FROM prepared)
SELECT total, n_phishing, n_safe, n_other,
  CASE WHEN total > 0 THEN 100.0 * n_phishing / total END AS pct_phishing,
  CASE WHEN total > 0 THEN 100.0 * n_safe / total END AS pct_safe,
  coalesce((SELECT string_agg(word, ', ' ORDER BY rank) FROM top), 'N/A') AS top_words,
  avg_phishing_length, avg_safe_length
FROM s"""

CLEANER_DISAGREEMENT_SQL = f"""
SELECT msg_id, {LABEL} AS label, {CLEAN} AS corpus_text, {scoring_clean('body')} AS scoring_text
FROM mail_messages WHERE body IS NOT NULL AND {CLEAN} <> {scoring_clean('body')}"""

CLEANER_SKEW_BY_CLASS_SQL = f"""
WITH d AS (SELECT {LABEL} AS label, ({CLEAN} <> {scoring_clean('body')}) AS differ
           FROM mail_messages WHERE body IS NOT NULL)
SELECT label, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE differ)::BIGINT AS n_differ,
  100.0 * count(*) FILTER (WHERE differ) / count(*) AS pct_differ FROM d GROUP BY label"""

EMPTY_CLEANED_TEXTS_SQL = f"""
SELECT msg_id, {LABEL} AS label,
  CASE WHEN body IS NULL THEN 'null' WHEN NOT regexp_matches(body, '[^{W}]') THEN 'blank' ELSE 'stripped' END
    AS body_state
FROM mail_messages WHERE {CLEAN} = ''"""

PREVIEW_CLEANED_SQL = f"""
SELECT substr({CLEAN}, 1, 200) AS preview FROM mail_messages ORDER BY ingested_at, msg_id LIMIT 1"""

# Scoring.

VALID = f"""valid AS (SELECT *, row_number() OVER () AS rid FROM score_requests WHERE {not_blank('email_text')}),
words AS (SELECT rid, request_id, string_split({scoring_clean('email_text')}, ' ') AS ws FROM valid),
terms AS (SELECT model_id, intercept, unnest(terms) AS term, unnest(weights) AS weight FROM scoring_models),
scores AS (
  SELECT w.rid, w.request_id, t.model_id,
    any_value(t.intercept) + sum(CASE WHEN list_contains(w.ws, t.term) THEN t.weight ELSE 0 END) AS z,
    list_sort(list(t.term) FILTER (WHERE list_contains(w.ws, t.term))) AS present
  FROM words w, terms t GROUP BY w.rid, w.request_id, t.model_id)"""

CLEAN_SCORING_TEXT_SQL = f"""SELECT request_id, {scoring_clean('email_text')} AS cleaned_text FROM score_requests"""

SPLIT_BLANK_REQUESTS_SQL = """
SELECT request_id, timezone('UTC', received_at) AS received_at, email_text, CASE WHEN email_text IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM score_requests WHERE email_text IS NULL OR NOT regexp_matches(email_text, '[^""" + W + """]')"""

SCORE_BATCH_SQL = f"""WITH {VALID}
SELECT request_id, CASE WHEN z > 0 THEN 'phishing' ELSE 'safe' END AS label,
  round(1.0 / (1.0 + exp(-abs(z))), 4) AS confidence, z > 0 AS is_phishing
FROM scores WHERE model_id = 9001"""

PREDICT_CLASS_SQL = f"""WITH {VALID}
SELECT request_id, (z > 0)::INTEGER AS prediction FROM scores WHERE model_id = 9001"""

VECTORIZE_MESSAGES_SQL = f"""WITH {VALID}
SELECT request_id, coalesce(present, []::VARCHAR[]) AS present_terms FROM scores WHERE model_id = 9001"""

SCORE_ALL_MODELS_SQL = f"""WITH {VALID}
SELECT request_id, model_id, z, CASE WHEN z > 0 THEN 'phishing' ELSE 'safe' END AS label,
  round(1.0 / (1.0 + exp(-abs(z))), 4) AS confidence, z > 0 AS is_phishing FROM scores"""

TERM_HIT_COUNTS_SQL = f"""WITH {VALID},
hits AS (SELECT model_id, unnest(present) AS term FROM scores)
SELECT t.model_id, t.term, count(h.term)::BIGINT AS n_requests
FROM terms t LEFT JOIN hits h ON h.model_id = t.model_id AND h.term = t.term GROUP BY t.model_id, t.term"""

VERDICT_COUNTS_SQL = f"""WITH {VALID},
v AS (SELECT CASE WHEN z > 0 THEN 'phishing' ELSE 'safe' END AS verdict FROM scores WHERE model_id = 9001
      UNION ALL SELECT 'rejected' FROM score_requests WHERE NOT {not_blank('email_text')}),
names AS (SELECT unnest(['phishing', 'safe', 'rejected']) AS verdict)
SELECT names.verdict, count(v.verdict)::BIGINT AS n FROM names LEFT JOIN v ON v.verdict = names.verdict
GROUP BY names.verdict"""

LOAD_SCORING_MODEL_SQL = """
SELECT model_id, unnest(terms) AS term, unnest(weights) AS weight, intercept FROM scoring_models
WHERE model_id = 9001"""

MAIL_SCORES = f"""rows AS (SELECT row_number() OVER () AS rid, mailbox, {LABEL} AS label,
                string_split({scoring_clean('body')}, ' ') AS ws
         FROM mail_messages WHERE {LABEL} IN (0, 1) AND {not_blank('body')}),
terms AS (SELECT model_id, intercept, unnest(terms) AS term, unnest(weights) AS weight FROM scoring_models),
preds AS (SELECT r.rid, any_value(r.mailbox) AS mailbox, any_value(r.label) AS label, t.model_id,
            (any_value(t.intercept) + sum(CASE WHEN list_contains(r.ws, t.term) THEN t.weight ELSE 0 END) > 0)::INTEGER
              AS prediction
          FROM rows r, terms t GROUP BY r.rid, t.model_id)"""

EVALUATE_MODEL_TABLE_SQL = f"""WITH {MAIL_SCORES},
c AS (SELECT model_id, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM preds GROUP BY model_id)
SELECT model_id, n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy FROM c"""

CONFUSION_MATRIX_BY_MAILBOX_SQL = f"""WITH {MAIL_SCORES}
SELECT mailbox, label, prediction, count(*)::BIGINT AS n FROM preds WHERE model_id = 9001
GROUP BY mailbox, label, prediction"""

SMS_PREPARED_SQL = f"""
SELECT v2 AS text, {label_of('v1')} AS label, {corpus_clean('v2')} AS cleaned_text,
  length({corpus_clean('v2')})::BIGINT AS text_length,
  (CASE WHEN {corpus_clean('v2')} = '' THEN 0 ELSE len(string_split({corpus_clean('v2')}, ' ')) END)::BIGINT
    AS word_count
FROM sms_export"""

DUPLICATE_EXPORTS_SQL = """
SELECT mailbox, count(*)::BIGINT AS n_rows, count(DISTINCT msg_id)::BIGINT AS n_messages,
  (count(*) - count(DISTINCT msg_id))::BIGINT AS n_copies,
  100.0 * (count(*) - count(DISTINCT msg_id)) / count(*) AS pct_copies
FROM mail_messages GROUP BY mailbox"""

VERDICT_DRIFT_BY_DAY_SQL = f"""WITH {VALID},
scored AS (SELECT CAST(timezone('UTC', r.received_at) AS DATE) AS day, r.client_app, (v.z > 0)::INTEGER AS p, 0 AS r
           FROM valid r JOIN scores v ON v.rid = r.rid AND v.model_id = 9001),
rejected AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, client_app, 0 AS p, 1 AS r
             FROM score_requests WHERE NOT {not_blank('email_text')}),
per AS (SELECT day, client_app, count(*)::BIGINT AS n_requests, sum(r)::BIGINT AS n_rejected,
          sum(p)::BIGINT AS n_phishing FROM (SELECT * FROM scored UNION ALL SELECT * FROM rejected) GROUP BY 1, 2)
SELECT *, CASE WHEN n_requests - n_rejected > 0 THEN 100.0 * n_phishing / (n_requests - n_rejected) END
  AS pct_phishing FROM per"""

PHISHING_BY_SENDER_DOMAIN_SQL = f"""
WITH r AS (SELECT CASE WHEN regexp_extract(sender, '@([^>\\s]+)', 1) <> ''
                       THEN lower(regexp_extract(sender, '@([^>\\s]+)', 1)) END AS domain,
                  {LABEL} AS label FROM mail_messages)
SELECT domain, count(*)::BIGINT AS n, count(*) FILTER (WHERE label = 1)::BIGINT AS n_phishing,
  100.0 * count(*) FILTER (WHERE label = 1) / count(*) AS pct_phishing FROM r GROUP BY domain"""

ATTACHMENT_TYPES_BY_CLASS_SQL = f"""
WITH f AS (SELECT msg_id, {LABEL} AS label, unnest(attachments) AS file FROM mail_messages)
SELECT label, lower(regexp_extract(file, '\\.([^.]+)$', 1)) AS extension, count(*)::BIGINT AS n_files,
  count(DISTINCT msg_id)::BIGINT AS n_messages
FROM f WHERE file IS NOT NULL GROUP BY 1, 2"""

SUBJECT_MARKERS_BY_CLASS_SQL = f"""
SELECT {LABEL} AS label, count(*)::BIGINT AS n, count(subject)::BIGINT AS n_with_subject,
  count(*) FILTER (WHERE regexp_matches(subject, '(?i)(^|[^a-z])re:'))::BIGINT AS n_reply,
  count(*) FILTER (WHERE regexp_matches(subject, '(?i)(^|[^a-z])fwd?:'))::BIGINT AS n_forward,
  count(*) FILTER (WHERE regexp_matches(subject, '(?i)\\[external\\]'))::BIGINT AS n_external
FROM mail_messages GROUP BY 1"""

SCORE_STREAM_ONCE_SQL = f"SELECT DISTINCT * FROM ({SCORE_BATCH_SQL})"

SENDER_BURST_ALERTS_SQL = f"""
WITH sent AS (
  SELECT DISTINCT msg_id, received_at, lower(regexp_extract(sender, '@([^@>{W}]*)[^@]*$', 1)) AS sender_domain
  FROM mail_messages WHERE received_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(received_at > lag(received_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM sent WHERE sender_domain != '' WINDOW w AS (PARTITION BY sender_domain ORDER BY received_at)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY sender_domain ORDER BY received_at, msg_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked)
SELECT sender_domain, min(received_at), max(received_at), count(*)
FROM numbered GROUP BY sender_domain, burst HAVING count(*) >= 3
"""

ONCE = f"""once AS (
  SELECT DISTINCT ON (msg_id) msg_id, ingested_at, received_at, mailbox, sender, {LABEL} AS label, {CLEAN} AS text
  FROM mail_messages)"""

_ADDRESS = "<([^<>]*)>[^<]*$"
PHISHING_CAMPAIGNS_SQL = f"""
WITH {ONCE},
sent AS (
  SELECT *, lower(regexp_replace(CASE WHEN regexp_matches(sender, '{_ADDRESS}') THEN regexp_extract(sender, '{_ADDRESS}', 1) ELSE sender END,
    '^[{W}]+|[{W}]+$', '', 'g')) AS address
  FROM once)
SELECT text, count(*), count(*) FILTER (label = 1), count(DISTINCT mailbox), count(DISTINCT address), min(received_at), max(received_at)
FROM sent WHERE text != '' GROUP BY text HAVING count(*) > 1 AND count(*) FILTER (label = 1) > 0
"""


def hosts_of(table: str, row_id: str, col: str) -> str:
    """Distinct (row, host) of the links in a text column."""
    link = f"unnest(regexp_extract_all({_lower(col)}, '(?:https?://|www\\.)[^{W}]*'))"
    host = "regexp_extract(regexp_replace(link, '^https?://', ''), '^[^/?#\\\\\"''<>]*')"
    host = f"regexp_replace(regexp_replace({host}, '^(?s:.*)@', ''), '(?s::.*)', '')"
    return (
        f"SELECT DISTINCT {row_id}, regexp_replace(regexp_replace({host}, '^www\\.', ''), '\\.+$', '') AS host "
        f"FROM (SELECT {row_id}, {link} AS link FROM {table})"
    )


PHISHING_LINK_HOSTS_SQL = f"""
WITH {ONCE},
linked AS ({hosts_of("mail_messages", "msg_id", "body")}),
asked AS (SELECT host, count(*) AS n FROM ({hosts_of("score_requests", "request_id", "email_text")}) GROUP BY host)
SELECT host, count(*) FILTER (label = 1), count(*) FILTER (label = 0), coalesce(any_value(n), 0), min(received_at) FILTER (label = 1)
FROM linked JOIN once USING (msg_id) LEFT JOIN asked USING (host)
WHERE host != '' GROUP BY host HAVING count(*) FILTER (label = 1) > 0
"""

KNOWN_PHISHING_IN_REQUESTS_SQL = f"""
WITH {ONCE},
known AS (
  SELECT text, arg_min(msg_id, (ingested_at, msg_id)) AS msg_id, len(string_split(text, ' ')) AS n_words
  FROM once GROUP BY text HAVING count(*) FILTER (label = 1) > count(*) FILTER (label = 0) AND len(string_split(text, ' ')) >= 5),
asked AS (SELECT DISTINCT ON (request_id) request_id, ' ' || {corpus_clean("email_text")} || ' ' AS line FROM score_requests),
met AS (SELECT *, substr(line, 1, strpos(line, ' ' || text || ' ')) AS before FROM asked JOIN known ON contains(line, ' ' || text || ' '))
SELECT request_id, msg_id, n_words, length(before) - length(replace(before, ' ', '')) - 1 FROM met
"""

#: Over the view ``records``, the records of all dropped datasets.
PREPARE_DROPS_SQL = f"""
WITH cleaned AS (SELECT drop_id, record_no, {label_of("raw_label")} AS label, {corpus_clean("text")} AS text FROM records),
words AS (
  SELECT drop_id, record_no, unnest(string_split(text, ' ')) AS word, generate_subscripts(string_split(text, ' '), 1) AS pos
  FROM cleaned WHERE label = 1),
counted AS (
  SELECT drop_id, word, count(*) AS n, min((record_no, pos)) AS seen FROM words
  WHERE length(word) > 2 AND word NOT IN ({STOP}) GROUP BY drop_id, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY drop_id ORDER BY n DESC, seen) AS rank FROM counted),
top AS (SELECT drop_id, string_agg(word, ', ' ORDER BY rank) AS top_words FROM ranked WHERE rank <= 5 GROUP BY drop_id)
SELECT drop_id, count(*), count(*) FILTER (label = 1), count(*) FILTER (label = 0), count(*) FILTER (label NOT IN (0, 1)),
  coalesce(any_value(top_words), 'N/A'), avg(length(text)) FILTER (label = 1), avg(length(text)) FILTER (label = 0)
FROM cleaned LEFT JOIN top USING (drop_id) GROUP BY drop_id
"""

#: Over ``records`` and the other labelled tables.
MERGED_TRAINING_SET_SQL = f"""
WITH said AS (
  SELECT 'drop' AS source, text, raw_label FROM records
  UNION ALL SELECT 'sms', v2, v1 FROM sms_export
  UNION ALL SELECT 'mail', body, category FROM (SELECT DISTINCT ON (msg_id) * FROM mail_messages)),
cleaned AS (SELECT source, {label_of("raw_label")} AS label, {corpus_clean("text")} AS text FROM said)
SELECT text, (2 * count(*) FILTER (label = 1) > count(*))::BIGINT, count(*) FILTER (label = 1), count(*) FILTER (label = 0), list_sort(list(DISTINCT source))
FROM cleaned WHERE text != '' AND label IN (0, 1) GROUP BY text HAVING 2 * count(*) FILTER (label = 1) != count(*)
"""

ORACLE_SQL = {
    "sender_burst_alerts": SENDER_BURST_ALERTS_SQL,
    "score_stream_once": SCORE_STREAM_ONCE_SQL,
    "attachment_types_by_class": ATTACHMENT_TYPES_BY_CLASS_SQL,
    "subject_markers_by_class": SUBJECT_MARKERS_BY_CLASS_SQL,
    "phishing_by_sender_domain": PHISHING_BY_SENDER_DOMAIN_SQL,
    "duplicate_exports": DUPLICATE_EXPORTS_SQL,
    "verdict_drift_by_day": VERDICT_DRIFT_BY_DAY_SQL,
    "label_counts": LABEL_COUNTS_SQL,
    "distinct_labels": DISTINCT_LABELS_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "label_mapping_audit": LABEL_MAPPING_AUDIT_SQL,
    "unmapped_labels": UNMAPPED_LABELS_SQL,
    "out_of_range_labels": OUT_OF_RANGE_LABELS_SQL,
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "class_distribution_by_mailbox": CLASS_DISTRIBUTION_BY_MAILBOX_SQL,
    "label_spellings_by_mailbox": LABEL_SPELLINGS_BY_MAILBOX_SQL,
    "clean_corpus_text": CLEAN_CORPUS_TEXT_SQL,
    "text_measures": TEXT_MEASURES_SQL,
    "training_set": TRAINING_SET_SQL,
    "class_rows": CLASS_ROWS_SQL,
    "avg_length_by_class": AVG_LENGTH_BY_CLASS_SQL,
    "class_corpus": CLASS_CORPUS_SQL,
    "content_tokens": CONTENT_TOKENS_SQL,
    "word_frequencies": WORD_FREQUENCIES_SQL,
    "top_words": TOP_WORDS_SQL,
    "top_words_per_class": TOP_WORDS_PER_CLASS_SQL,
    "top_words_by_mailbox": TOP_WORDS_BY_MAILBOX_SQL,
    "vocabulary_size_by_class": VOCABULARY_SIZE_BY_CLASS_SQL,
    "top_bigrams_per_class": TOP_BIGRAMS_PER_CLASS_SQL,
    "eda_summary": EDA_SUMMARY_SQL,
    "cleaner_disagreement": CLEANER_DISAGREEMENT_SQL,
    "cleaner_skew_by_class": CLEANER_SKEW_BY_CLASS_SQL,
    "empty_cleaned_texts": EMPTY_CLEANED_TEXTS_SQL,
    "preview_cleaned": PREVIEW_CLEANED_SQL,
    "clean_scoring_text": CLEAN_SCORING_TEXT_SQL,
    "split_blank_requests": SPLIT_BLANK_REQUESTS_SQL,
    "score_batch": SCORE_BATCH_SQL,
    "predict_class": PREDICT_CLASS_SQL,
    "vectorize_messages": VECTORIZE_MESSAGES_SQL,
    "score_all_models": SCORE_ALL_MODELS_SQL,
    "term_hit_counts": TERM_HIT_COUNTS_SQL,
    "verdict_counts": VERDICT_COUNTS_SQL,
    "load_scoring_model": LOAD_SCORING_MODEL_SQL,
    "evaluate_model_table": EVALUATE_MODEL_TABLE_SQL,
    "confusion_matrix_by_mailbox": CONFUSION_MATRIX_BY_MAILBOX_SQL,
    "standardize_sms_export": SMS_PREPARED_SQL,
    "score_stream": SCORE_BATCH_SQL,
    "stream_rejected_requests": SPLIT_BLANK_REQUESTS_SQL,
    "stream_verdict_counts": VERDICT_COUNTS_SQL,
    "streaming_label_counts": LABEL_COUNTS_SQL,
    "streaming_top_words": TOP_WORDS_SQL,
    "export_training_set": TRAINING_SET_SQL,
    "prepare_corpus": TRAINING_SET_SQL,
}
