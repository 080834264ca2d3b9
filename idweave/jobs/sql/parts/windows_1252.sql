-- The character of each byte in Windows-1252, with U+FFFD for the five undefined ones.
SELECT list_transform(
    range(256),
    lambda byte: CASE
        WHEN byte BETWEEN 128 AND 159 THEN '€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ'[byte - 127]
        ELSE chr(byte::INT)
    END
) AS characters
