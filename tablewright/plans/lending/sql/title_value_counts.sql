WITH titles AS (
    SELECT if(count(*) > 10, loan_title, 'Other') AS title, count(*) AS n
    FROM rejected_loans WHERE loan_title IS NOT NULL GROUP BY loan_title
)
SELECT title, sum(n)::BIGINT AS row_count, count(*) AS title_count,
       sum(n) / sum(sum(n)) OVER () AS share,
       row_number() OVER (ORDER BY sum(n) DESC, title)::INT AS count_rank
FROM titles GROUP BY title
