-- Program use as 0/1, and null where the header lacks the question.
SELECT row_no, anio, as_text(hhid) AS id_hogar,
    CASE WHEN 'QH91' IN names THEN coalesce(as_integer(qh91) = 1, false)::INT END
        AS hogar_beneficiario_beca18,
    CASE WHEN 'QH93' IN names THEN coalesce(as_integer(qh93) = 1, false)::INT END
        AS hogar_beneficiario_trabaja_peru,
    CASE WHEN 'QH95' IN names THEN coalesce(as_integer(qh95) = 1, false)::INT END
        AS hogar_beneficiario_juntos,
    CASE WHEN 'QH99' IN names THEN coalesce(as_integer(qh99) = 1, false)::INT END
        AS hogar_beneficiario_pension65,
    CASE WHEN 'QH101' IN names THEN coalesce(as_integer(qh101) = 1, false)::INT END
        AS hogar_recibe_vaso_de_leche,
    CASE WHEN 'QH103' IN names THEN coalesce(as_integer(qh103) = 1, false)::INT END
        AS hogar_recibe_comedor_popular,
    CASE WHEN 'QH106' IN names THEN coalesce(as_integer(qh106) = 1, false)::INT END
        AS hogar_recibe_cuna_mas
FROM {PROGRAMS_cells}
