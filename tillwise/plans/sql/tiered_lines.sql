-- uses: steady_product_lines, price_tiers
SELECT steady_product_lines.*, method,
       CASE price_tier WHEN 'Budget' THEN amount ELSE 0 END AS budget,
       CASE price_tier WHEN 'Low-Mid' THEN amount ELSE 0 END AS low_mid,
       CASE price_tier WHEN 'High-Mid' THEN amount ELSE 0 END AS high_mid,
       CASE price_tier WHEN 'Premium' THEN amount ELSE 0 END AS premium
FROM steady_product_lines
JOIN price_tiers USING (commodity)
