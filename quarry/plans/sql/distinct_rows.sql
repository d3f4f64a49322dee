-- Raw lines without exact repeats.
SELECT DISTINCT * FROM order_lines
