FROM letter
WHERE language = 'French' AND letter_code IN ('AE001', 'RE001')
