SELECT filename, min(url) AS url, count(*) AS listings, filename IN (SELECT filename FROM loan_files) AS landed
FROM ${link_manifest}
ANTI JOIN loans USING (filename)
GROUP BY filename
