WITH ids AS (SELECT ipp_canonique FROM @query(best_record) WHERE ipp_canonique IS NOT NULL)
SELECT ipp_canonique, ipp_canonique AS id_value, 'official' AS id_use, NULL::DATE AS period_end
FROM ids
UNION ALL
SELECT ipp_canonique, ipp, 'old', max(@date(date_modification))
FROM ids
JOIN identifiants_ipp ON ipp_principal = ipp_canonique AND ipp <> ipp_canonique
WHERE @status(statut) = 'DEPRECIE' AND trim(ipp_principal, ' ') <> ''
GROUP BY ipp_canonique, ipp
