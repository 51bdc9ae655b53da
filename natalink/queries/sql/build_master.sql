-- The master table, with its numeric answers packed in the order of their names.
SELECT
    birth_row, anio, id_hogar, id_miembro_hogar, id_cuestionario_mujer, id_nacimiento,
    educacion_nino, educacion_padre, ubigeo, latitud, longitud, educacion_madre, fuente_agua_beber,
    tipo_servicio_higienico, material_piso, material_paredes, material_techo, combustible_cocina,
    idioma_madre, etnicidad_madre, lugar_parto, peso_bebe_nacimiento_gr, departamento,
    macroregion_inei, distance_km_capital_province,
    [
        altitud_metros, bebe_esta_vivo, bebe_tuvo_control_medico_1er_mes,
        complicacion_parto_sangrado_excesivo, complicacion_postparto_sangrado_intenso,
        conoce_alimento_anemia_carnes_rojas, conoce_sintoma_anemia_cansancio,
        consumio_hierro_jarabe_ult_7_dias, consumio_micronutrientes_ult_7_dias,
        consumio_suplemento_hierro_embarazo, controles_prenatales_num,
        decision_sobre_compras_grandes, decision_sobre_su_salud, deseo_mas_hijos,
        dieta_nino_carnes_ayer, dieta_nino_huevos_ayer, dx_anemia_bebe, edad_madre,
        edad_meses_eval_desarrollo, edad_mujer_primer_parto, edad_nino, edad_padre,
        edad_primera_union, educacion_pareja, estado_civil, frecuencia_escucha_radio,
        frecuencia_lee_periodico, frecuencia_ve_tv, hogar_beneficiario_beca18,
        hogar_beneficiario_juntos, hogar_beneficiario_pension65, hogar_beneficiario_trabaja_peru,
        hogar_recibe_comedor_popular, hogar_recibe_cuna_mas, hogar_recibe_vaso_de_leche, idh_2019,
        indice_densidad_estado, indice_vulnerabilidad_alimentaria,
        intervalo_nacimiento_anterior_meses, justifica_golpear_si_sale_sin_avisar, latitude,
        longitude, madre_afiliada_sis_embarazo, madre_hemoglobina_ajustada, madre_imc,
        madre_nivel_anemia, madre_peso_kg, madre_talla_cm, mujer_actualmente_embarazada,
        mujer_trabaja_actualmente, mujer_uso_anticonceptivo_alguna_vez, num_habitaciones_dormir,
        padre_golpeo_a_madre, pareja_celoso_si_habla_con_otro_hombre,
        pareja_insiste_en_saber_donde_va, pareja_la_humilla, parto_fue_cesarea, pct_pobreza_extrema,
        pct_pobreza_total, pob_densidad_2020, puntaje_riqueza, quien_decide_gastos_mujer,
        quintil_riqueza, quintil_riqueza_mujer, reporto_mortalidad_hermanas, sexo_bebe,
        sufrio_violencia_emocional, sufrio_violencia_fisica_empujon,
        sufrio_violencia_sexual_forzada, tiene_carnet_salud, tiene_dni, tiene_electricidad,
        tiene_ganado, tiene_refrigeradora, tiene_terreno_agricola, tiene_tv, tomo_suplemento_hierro,
        total_hijos_nacidos, tuvo_control_cred, tuvo_diarrea_ult_2_semanas,
        tuvo_fiebre_ult_2_semanas, tuvo_tos_ult_2_semanas, vacuna_sarampion
    ]::DOUBLE[] AS other_values
FROM {master_columns}
