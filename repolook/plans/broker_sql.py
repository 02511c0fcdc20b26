"""Reference SQL (DuckDB dialect) for the broker plans, over views named after the tables.

Each constant states what one query returns, written independently of the
DataFrame code so tests can compare the two.
"""

# Distinct lines, classified, with request and reply fields extracted.
LINES = """
WITH d AS (SELECT DISTINCT ON (msg_id) * FROM broker_lines),
c AS (SELECT *, strpos(value, '---') AS tp FROM d),
k AS (SELECT *,
        CASE WHEN tp > 0 AND substr(value, 1, tp - 1) = 'C' THEN 'request'
             WHEN tp > 0 AND substr(value, 1, tp - 1) = 'S' THEN 'reply'
             WHEN value IN ('DISCONNECTED', 'DISCONNECT') THEN 'control'
             ELSE 'ignored' END AS kind
      FROM c),
p AS (SELECT *, CASE WHEN kind IN ('request', 'reply') THEN substr(value, tp + 3) END AS payload FROM k),
f AS (SELECT *, strpos(payload, '--') AS fp FROM p),
x AS (SELECT *, CASE WHEN fp > 0 THEN substr(payload, 1, fp - 1) END AS head,
                CASE WHEN fp > 0 THEN substr(payload, fp + 2) END AS rest FROM f),
e AS (SELECT *,
        CASE WHEN kind IN ('request', 'reply') AND fp = 0 THEN 'no_separator'
             WHEN kind = 'request' AND length(rest) = 0 THEN 'empty_text'
             WHEN kind = 'reply' AND NOT (regexp_full_match(head, '[+-]?[0-9]+')
                                          AND TRY_CAST(head AS INTEGER) IS NOT NULL) THEN 'bad_client'
        END AS error
      FROM x),
lines AS (
  SELECT msg_id, broker_id, slot, sent_at, recv_at, value, kind, payload, error,
         CASE WHEN kind = 'request' AND error IS NULL THEN head END AS client_id,
         CASE WHEN kind = 'request' AND error IS NULL THEN rest END AS text,
         CASE WHEN kind = 'reply' AND error IS NULL THEN CAST(head AS INTEGER) END AS client_no,
         CASE WHEN kind = 'reply' AND error IS NULL THEN rest END AS body,
         CASE WHEN kind = 'control' THEN 'control'
              WHEN kind = 'ignored' OR error IS NOT NULL THEN 'bad'
              ELSE kind END AS status,
         CAST(timezone('UTC', recv_at) AS DATE) AS day,
         epoch_us(recv_at) AS recv_us
  FROM e),
req AS (SELECT * FROM lines WHERE status = 'request'),
rep AS (SELECT * FROM lines WHERE status = 'reply'),
registry AS (
  SELECT broker_id, CAST(row_number() OVER (PARTITION BY broker_id ORDER BY slot, opened_at, conn_id) AS INTEGER)
           AS client_no, slot, conn_id, peer_host
  FROM (SELECT DISTINCT ON (conn_id) * FROM broker_slots) s WHERE slot >= 2)
"""

DEDUPE_BROKER_LINES = LINES + "SELECT msg_id, broker_id, slot, sent_at, recv_at, value FROM lines"

CLASSIFY_BROKER_LINES = LINES + "SELECT msg_id, broker_id, slot, recv_at, kind, payload FROM lines"

EXTRACT_REQUESTS = LINES + """
SELECT msg_id, broker_id, slot, sent_at, recv_at, client_id, text, error FROM lines WHERE kind = 'request'"""

EXTRACT_REPLIES = LINES + """
SELECT msg_id, broker_id, recv_at, client_no, body, error FROM lines WHERE kind = 'reply'"""

QUARANTINE_BAD_LINES = LINES + """
SELECT msg_id, broker_id, recv_at, value, CASE WHEN kind = 'ignored' THEN 'ignored' ELSE error END AS reason
FROM lines WHERE status = 'bad'"""

NUMBER_CLIENTS = LINES + "SELECT broker_id, client_no, slot, conn_id, peer_host FROM registry"

ROUTE_REPLIES = LINES + """
SELECT r.msg_id, r.broker_id, r.client_no, g.slot, g.conn_id, g.conn_id IS NOT NULL AS deliverable, r.body
FROM rep r LEFT JOIN registry g ON g.broker_id = r.broker_id AND g.client_no = r.client_no"""

RENDER_REQUEST_LINES = LINES + "SELECT msg_id, 'C---' || client_id || '--' || text AS line FROM req"

FIRST_REQUEST_PER_BATCH = LINES + """
SELECT broker_id, timezone('UTC', make_timestamp(b)) AS batch_start,
       arg_min(msg_id, [recv_us, msg_id]) AS msg_id, arg_min(client_id, [recv_us, msg_id]) AS client_id,
       arg_min(text, [recv_us, msg_id]) AS text, count(*) AS n_requests
FROM (SELECT *, recv_us - (recv_us % 2000000) AS b FROM req) t
GROUP BY broker_id, b"""

PARSE_REPLY_BODIES = LINES + """,
m AS (SELECT msg_id, body, instr(substr(body, 7), '   DESCRIPTION: ') AS dp0,
             length(body) - strpos(reverse(body), reverse('   Link: ')) - 7 AS lp FROM rep),
n AS (SELECT *, CASE WHEN dp0 > 0 THEN dp0 + 6 END AS dp FROM m),
ok AS (SELECT *, starts_with(body, 'Name: ') AND dp IS NOT NULL AND strpos(body, '   Link: ') > 0
                 AND lp >= dp + 16 AS good FROM n)
SELECT msg_id,
       CASE WHEN good THEN substr(body, 7, dp - 7) END AS name,
       CASE WHEN good THEN substr(body, dp + 16, lp - dp - 16) END AS description,
       CASE WHEN good THEN substr(body, lp + 9) END AS url,
       CASE WHEN good THEN NULL ELSE 'layout' END AS error
FROM ok"""

MESSAGES_PER_BATCH = LINES + """
SELECT broker_id, timezone('UTC', make_timestamp(recv_us - (recv_us % 2000000))) AS batch_start,
       count(*) AS n_lines, count(*) FILTER (WHERE status = 'request') AS n_requests,
       count(*) FILTER (WHERE status = 'reply') AS n_replies,
       count(*) FILTER (WHERE status = 'control') AS n_control,
       count(*) FILTER (WHERE status = 'bad') AS n_bad
FROM lines GROUP BY 1, 2"""

REQUEST_VOLUME_BY_CLIENT_DAY = LINES + """
SELECT broker_id, client_id, day, count(*) AS n_requests, count(DISTINCT lower(text)) AS n_distinct_texts,
       min(recv_at) AS first_recv_at, max(recv_at) AS last_recv_at
FROM req GROUP BY 1, 2, 3"""

TOP_REQUESTED_NAMES_DAILY = LINES + """
SELECT day, CAST(rank_no AS INTEGER) AS rank_no, name, n_requests FROM (
  SELECT day, name, n_requests, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, name) AS rank_no
  FROM (SELECT day, trim(lower(text)) AS name, count(*) AS n_requests FROM req GROUP BY 1, 2) c) r
WHERE rank_no <= 10"""

BROKER_LOAD_BY_SLOT = LINES + """
SELECT broker_id, slot, count(*) AS n_lines, count(*) FILTER (WHERE status = 'request') AS n_requests,
       count(*) FILTER (WHERE status = 'bad') AS n_bad, min(recv_at) AS first_recv_at, max(recv_at) AS last_recv_at
FROM lines GROUP BY 1, 2"""

LATE_REQUEST_REPORT = LINES + """
SELECT broker_id, day, count(*) AS n_stamped,
       count(*) FILTER (WHERE recv_us - epoch_us(sent_at) > 300000000) AS n_late,
       max((recv_us - epoch_us(sent_at)) / 1000000.0) AS max_delay_s
FROM req WHERE sent_at IS NOT NULL GROUP BY 1, 2"""

CLIENT_ACTIVITY_RANK = LINES + """
SELECT broker_id, day, client_id, n_requests,
       CAST(dense_rank() OVER (PARTITION BY broker_id, day ORDER BY n_requests DESC) AS INTEGER) AS rank_no
FROM (SELECT broker_id, day, client_id, count(*) AS n_requests FROM req GROUP BY 1, 2, 3) c"""

CLIENT_SESSIONS = LINES + """,
g AS (SELECT broker_id, client_id, recv_us,
             CASE WHEN recv_us - lag(recv_us) OVER w > 1800000000 OR lag(recv_us) OVER w IS NULL THEN 1 ELSE 0 END
               AS new
      FROM req WINDOW w AS (PARTITION BY broker_id, client_id ORDER BY recv_us)),
s AS (SELECT *, sum(new) OVER (PARTITION BY broker_id, client_id ORDER BY recv_us
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT broker_id, client_id, timezone('UTC', make_timestamp(min(recv_us))) AS session_start,
       timezone('UTC', make_timestamp(max(recv_us))) AS session_end, count(*) AS n_requests
FROM s GROUP BY broker_id, client_id, sid"""

REPLY_LATENCY = LINES + """,
rq AS (SELECT msg_id, broker_id, TRY_CAST(client_id AS INTEGER) AS client_no, recv_us FROM req
       WHERE regexp_full_match(client_id, '[+-]?[0-9]+') AND TRY_CAST(client_id AS INTEGER) IS NOT NULL),
cand AS (SELECT r.msg_id, q.msg_id AS qid, q.recv_us AS qus
         FROM rep r JOIN rq q ON q.broker_id = r.broker_id AND q.client_no = r.client_no
          AND q.recv_us <= r.recv_us AND q.recv_us >= r.recv_us - 60000000),
best AS (SELECT msg_id, arg_max(qid, [qus, qid]) AS qid, max(qus) AS qus FROM cand GROUP BY msg_id)
SELECT r.msg_id, r.broker_id, r.client_no, b.qid AS request_msg_id,
       CAST(floor((r.recv_us - b.qus) / 1000) AS BIGINT) AS latency_ms
FROM rep r LEFT JOIN best b ON b.msg_id = r.msg_id"""

UNANSWERED_REQUESTS = LINES + """,
rq AS (SELECT *, CASE WHEN regexp_full_match(client_id, '[+-]?[0-9]+') THEN TRY_CAST(client_id AS INTEGER) END
              AS cno FROM req)
SELECT q.msg_id, q.broker_id, q.client_id, q.recv_at FROM rq q
WHERE q.cno IS NULL OR NOT EXISTS (
  SELECT 1 FROM rep r WHERE r.broker_id = q.broker_id AND r.client_no = q.cno
   AND r.recv_us > q.recv_us AND r.recv_us <= q.recv_us + 5000000)"""

RECONCILE_REQUEST_LOG = LINES + """,
lg AS (SELECT msg_id, count(*) AS n FROM request_log WHERE msg_id IS NOT NULL GROUP BY msg_id),
hz AS (SELECT max(logged_at) AS t FROM request_log WHERE msg_id IS NOT NULL)
SELECT msg_id, 'missing' AS status, 0 AS n_log_rows FROM req, hz
  WHERE req.recv_at <= hz.t AND msg_id NOT IN (SELECT msg_id FROM lg)
UNION ALL SELECT msg_id, 'duplicated', n FROM lg WHERE n >= 2
UNION ALL SELECT msg_id, 'orphan', n FROM lg WHERE msg_id NOT IN (SELECT msg_id FROM broker_lines)"""

# The exact counts the approximate query estimates.
EXACT_DISTINCT_CLIENTS_DAILY = LINES + """
SELECT day, count(*) AS n_requests, count(DISTINCT (broker_id, client_id)) AS approx_clients FROM req GROUP BY day"""

APPROX_TOP_REQUESTS = LINES + """,
named AS (SELECT trim(lower(text)) AS name, count(*) AS est_requests FROM req GROUP BY 1)
SELECT name, est_requests FROM named WHERE est_requests >= 0.01 * (SELECT sum(est_requests) FROM named)"""

# Broker line stream results that equal batch queries.
DEDUPE_STREAM = DEDUPE_BROKER_LINES
CLIENT_SESSIONS_STREAM = CLIENT_SESSIONS
ROUTE_REPLIES_STREAM = ROUTE_REPLIES

REQUEST_RATE_STREAM = LINES + """,
w AS (SELECT broker_id, recv_us - (recv_us % 10000000) - k * 10000000 AS ws
      FROM req, range(0, 6) t(k))
SELECT broker_id, timezone('UTC', make_timestamp(ws)) AS window_start,
       timezone('UTC', make_timestamp(ws + 60000000)) AS window_end, count(*) AS n_requests
FROM w GROUP BY broker_id, ws"""

TOP_NAMES_HOURLY_STREAM = LINES + """
SELECT hour_start, CAST(rank_no AS INTEGER) AS rank_no, name, n_requests FROM (
  SELECT hour_start, name, n_requests,
         row_number() OVER (PARTITION BY hour_start ORDER BY n_requests DESC, name) AS rank_no
  FROM (SELECT timezone('UTC', make_timestamp(recv_us - (recv_us % 3600000000))) AS hour_start,
               trim(lower(text)) AS name, count(*) AS n_requests FROM req GROUP BY 1, 2) c) r
WHERE rank_no <= 5"""

BROKER_RELAY_STREAM = LINES + """
SELECT l.msg_id, l.broker_id, l.kind,
       CASE WHEN status = 'request' THEN 'forward'
            WHEN status = 'reply' AND g.slot IS NOT NULL THEN 'deliver'
            WHEN status = 'reply' THEN 'undeliverable'
            WHEN status = 'control' THEN 'control' ELSE 'quarantine' END AS action,
       CAST(CASE WHEN status = 'request' THEN 1 WHEN status = 'reply' THEN g.slot END AS INTEGER) AS target_slot,
       CASE WHEN status = 'request' THEN client_id || '--' || text WHEN status = 'reply' THEN body END AS forwarded
FROM lines l LEFT JOIN registry g ON g.broker_id = l.broker_id AND g.client_no = l.client_no"""

REPLY_DELIVERY_DAILY = LINES + """
SELECT r.broker_id, r.day, count(*) AS n_replies, count(g.conn_id) AS n_delivered,
       count(*) - count(g.conn_id) AS n_undeliverable, count(g.conn_id) / count(*) AS delivered_share
FROM rep r LEFT JOIN registry g ON g.broker_id = r.broker_id AND g.client_no = r.client_no
GROUP BY 1, 2"""

BROKER_CAPACITY_REPORT = """
WITH s AS (SELECT DISTINCT broker_id, conn_id, epoch_us(opened_at) AS a, epoch_us(closed_at) AS b FROM broker_slots),
last AS (SELECT greatest(max(a), max(b)) AS t FROM s),
real AS (SELECT * FROM s WHERE b IS NULL OR b > a),
points AS (SELECT DISTINCT broker_id, t FROM (SELECT broker_id, a AS t FROM real UNION ALL SELECT broker_id, b FROM real WHERE b IS NOT NULL)),
levels AS (SELECT p.broker_id, p.t, count(r.conn_id) AS n,
                  coalesce(lead(p.t) OVER (PARTITION BY p.broker_id ORDER BY p.t), (SELECT t FROM last)) AS until
           FROM points p LEFT JOIN real r ON r.broker_id = p.broker_id AND r.a <= p.t AND (r.b IS NULL OR r.b > p.t) GROUP BY 1, 2),
peaks AS (SELECT broker_id, max(n) AS n, arg_min(t, [-n, t]) AS t, sum(CASE WHEN n > 9 THEN until - t ELSE 0 END) / 1e6 AS over
          FROM levels GROUP BY 1)
SELECT c.broker_id, c.n_connections, coalesce(p.n, 0) AS peak_open, timezone('UTC', make_timestamp(p.t)) AS peak_at,
       coalesce(p.over, 0) AS seconds_over
FROM (SELECT broker_id, count(DISTINCT conn_id) AS n_connections FROM s GROUP BY 1) c LEFT JOIN peaks p USING (broker_id)"""

# Each accepted request with its earliest answer, if it has one.
ANSWERS = LINES + """,
answers AS (SELECT q.msg_id, q.broker_id, q.recv_at, q.recv_us, min(r.published_at) AS published_at
            FROM req q LEFT JOIN reply_log r ON r.msg_id = q.msg_id GROUP BY ALL)
"""

LOOKUP_OUTAGE_REPORT = ANSWERS + """,
waits AS (SELECT recv_at AS s, published_at AS e FROM answers WHERE epoch_us(published_at) - recv_us > 60000000),
marked AS (SELECT *, CASE WHEN s <= max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new
           FROM waits),
numbered AS (SELECT *, sum(new) OVER (ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS i FROM marked),
outages AS (SELECT min(s) AS started_at, max(e) AS ended_at, count(*) AS n_delayed FROM numbered GROUP BY i)
SELECT *, (SELECT count(*) FROM answers a WHERE a.published_at IS NULL AND a.recv_at BETWEEN started_at AND ended_at) AS n_unanswered
FROM outages"""

LOOKUP_STREAM_LATENCY = ANSWERS + """
SELECT broker_id, timezone('UTC', make_timestamp(recv_us - recv_us % 2000000)) AS batch_start, count(*) AS n_requests,
       count(published_at) AS n_answered, avg((epoch_us(published_at) - recv_us) / 1000) AS mean_latency_ms,
       max((epoch_us(published_at) - recv_us) / 1000) AS max_latency_ms
FROM answers GROUP BY 1, 2"""

REPAIR_REQUEST_LOG = LINES + """,
guess AS (SELECT l.log_id, arg_max(q.msg_id, [q.recv_us, q.msg_id]) AS found
          FROM request_log l JOIN req q ON l.msg_id IS NULL AND q.client_id = l.cliente AND string_split(q.text, '--')[1] = l.texto
                                       AND q.recv_at <= l.logged_at GROUP BY 1),
traced AS (SELECT l.log_id, coalesce(l.msg_id, g.found) AS msg_id, l.cliente, l.texto, l.logged_at
           FROM request_log l LEFT JOIN guess g USING (log_id))
SELECT t.log_id, t.msg_id, t.cliente, coalesce(q.text, t.texto) AS texto, t.logged_at,
       CASE WHEN q.msg_id IS NULL THEN 'untraced'
            WHEN row_number() OVER (PARTITION BY q.msg_id ORDER BY t.logged_at, t.log_id) = 1 THEN 'kept' ELSE 'repeat' END AS status
FROM traced t LEFT JOIN req q ON q.msg_id = t.msg_id"""
