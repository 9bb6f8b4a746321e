WITH rates AS (
    SELECT term, int_rate,
           (max(int_rate) OVER () - min(int_rate) OVER ()) * 0.1::DOUBLE AS margin,
           min(int_rate) OVER () - margin AS low,
           (max(int_rate) OVER () + margin - low) / 30 AS width
    FROM accepted_loans WHERE isfinite(int_rate) AND term IS NOT NULL
)
SELECT term, bin_no::INT AS bin_no, low + bin_no * width AS bin_low,
       low + (bin_no + 1) * width AS bin_high,
       count(*) FILTER (floor((int_rate - low) / width) = bin_no) AS row_count,
       100 * row_count / count(*) AS pct
FROM (SELECT *, unnest(range(30)) AS bin_no FROM rates WHERE margin > 0)
GROUP BY term, bin_no, low, width
