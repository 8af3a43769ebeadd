-- uses: sample_cells
SELECT feature, coalesce(median(finite), 0) AS fill_value FROM sample_cells GROUP BY feature
