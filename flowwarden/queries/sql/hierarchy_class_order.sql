-- uses: class_order
SELECT * FROM class_order
