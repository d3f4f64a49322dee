-- Orders with at least one returned line.
SELECT *
FROM order_headers h
WHERE EXISTS (SELECT 1 FROM order_lines l
              WHERE l.order_id = h.order_id
                AND lower(trim(l.line_status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'returned')
