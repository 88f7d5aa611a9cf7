-- Deliveries repeating an earlier body byte for byte.
SELECT msg_offset, first_offset, copy_number FROM (
  SELECT msg_offset, min(msg_offset) OVER (PARTITION BY body) AS first_offset,
         row_number() OVER (PARTITION BY body ORDER BY msg_offset) AS copy_number FROM messages)
WHERE copy_number > 1
