-- Every birth with the age and schooling of the child, the head and the spouse.
WITH roster AS (
    SELECT m.*, coalesce(label, nivel_educativo::VARCHAR) AS schooling
    FROM {RECH1} m LEFT JOIN codebook ON question = 'hv109' AND code = nivel_educativo
)
SELECT b.*, c.edad_anios AS edad_nino, c.schooling AS educacion_nino,
    h.edad_anios AS edad_padre, h.schooling AS educacion_padre,
    s.edad_anios AS edad_madre, s.schooling AS educacion_madre
FROM {birth_identities} b
LEFT JOIN roster c USING (anio, id_hogar, id_miembro_hogar)
LEFT JOIN (FROM roster WHERE parentesco_jefe_hogar = 1) h USING (anio, id_hogar)
LEFT JOIN (FROM roster WHERE parentesco_jefe_hogar = 2) s USING (anio, id_hogar)
