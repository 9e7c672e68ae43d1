SELECT * FROM product_versions
