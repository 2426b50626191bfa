WITH histogram AS (
    SELECT freq, count(*) AS n_words FROM (SELECT count(*) AS freq FROM words GROUP BY word) GROUP BY freq
)
SELECT this.freq,
       this.n_words,
       (sum(this.n_words) OVER (ORDER BY this.freq))::BIGINT AS running_words,
       this.freq * this.n_words / (SELECT count(*) FROM words) AS token_share,
       above.freq * above.n_words / this.n_words AS adjusted_freq
FROM histogram AS this LEFT JOIN histogram AS above ON above.freq = this.freq + 1
