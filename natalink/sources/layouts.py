"""Layouts of the 25 files in a survey year: columns, keys and header validation rules."""

from __future__ import annotations

from dataclasses import dataclass

from natalink.functions.cells import CellType
from natalink.names import BIRTH, HOUSEHOLD, MEMBER, WOMAN

TEXT, DECIMAL = CellType.TEXT, CellType.DECIMAL
LINES_TABLE = "survey_lines"
SCORES_TABLE = "fold_scores"

# Header normalization rules, as (characters to replace, replacement for each).
SPACES_AS_UNDERSCORES = (" ", "_")
WITHOUT_SEPARATORS = (" _.", "")


@dataclass(frozen=True)
class Field:
    """A column definition: source header name, output name and data type."""

    header: str
    name: str
    kind: CellType = CellType.INTEGER

    @property
    def raw(self) -> str:
        """The raw column name in landed tables, also used as the codebook question name."""
        return self.header.lower()


@dataclass(frozen=True)
class Layout:
    """The schema of a survey file. Lenient layouts load even if header columns are missing."""

    name: str
    table: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    lenient: bool = False
    respelling: tuple[str, str] = ("", "")
    encoding: str = "UTF-8"

    @property
    def arrives_as_lines(self) -> bool:
        return self.table == LINES_TABLE

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def answers(self) -> list[str]:
        return [name for name in self.names if name not in self.key]

    def field(self, name: str) -> Field:
        return self.fields[self.names.index(name)]

    def respell(self, header_name: str) -> str:
        characters, replacement = self.respelling
        return header_name.translate(
            {ord(character): replacement for character in characters}
        )


_HHID = Field("HHID", HOUSEHOLD, TEXT)
_CASEID = Field("CASEID", WOMAN, TEXT)

# Map each file's published variable codes to the column names used in all outputs.
RECH0 = Layout(
    "RECH0",
    "households",
    (HOUSEHOLD,),
    (
        _HHID,
        Field("HV001", "id_conglomerado", TEXT),
        Field("HV002", "id_vivienda", TEXT),
        Field("HV005", "factor_ponderacion_hogar"),
        Field("HV024", "region"),
        Field("HV025", "area_residencia"),
        Field("HV040", "altitud_metros"),
        Field("UBIGEO", "ubigeo", TEXT),
        Field("LATITUDY", "latitud", DECIMAL),
        Field("LONGITUDX", "longitud", DECIMAL),
    ),
)
RECH1 = Layout(
    "RECH1",
    "members",
    (HOUSEHOLD, MEMBER),
    (
        _HHID,
        Field("HVIDX", MEMBER, TEXT),
        Field("HV101", "parentesco_jefe_hogar"),
        Field("HV104", "sexo"),
        Field("HV105", "edad_anios"),
        Field("HV109", "nivel_educativo"),
    ),
)
RECH4 = Layout(
    "RECH4",
    "members",
    (HOUSEHOLD, MEMBER),
    (
        _HHID,
        Field("HHO", MEMBER, TEXT),
        Field("SH11A", "seguro_essalud"),
        Field("SH11C", "seguro_sis"),
    ),
)
RECH23 = Layout(
    "RECH23",
    "dwellings",
    (HOUSEHOLD,),
    (
        _HHID,
        Field("HV201", "fuente_agua_beber"),
        Field("HV205", "tipo_servicio_higienico"),
        Field("HV206", "tiene_electricidad"),
        Field("HV208", "tiene_tv"),
        Field("HV209", "tiene_refrigeradora"),
        Field("HV213", "material_piso"),
        Field("HV214", "material_paredes"),
        Field("HV215", "material_techo"),
        Field("HV216", "num_habitaciones_dormir"),
        Field("HV220", "edad_jefe_hogar"),
        Field("HV226", "combustible_cocina"),
        Field("HV244", "tiene_terreno_agricola"),
        Field("HV246", "tiene_ganado"),
        Field("HV270", "quintil_riqueza"),
        Field("HV271", "puntaje_riqueza", DECIMAL),
    ),
    lenient=True,
)
REC0111 = Layout(
    "REC0111",
    "women",
    (WOMAN,),
    (
        _CASEID,
        _HHID,
        Field("V012", "edad_mujer"),
        Field("V102", "area_residencia_mujer"),
        Field("V106", "nivel_educativo_mujer"),
        Field("V130", "religion_mujer"),
        Field("V157", "frecuencia_lee_periodico"),
        Field("V158", "frecuencia_escucha_radio"),
        Field("V159", "frecuencia_ve_tv"),
        Field("V190", "quintil_riqueza_mujer"),
    ),
)
REC91 = Layout(
    "REC91",
    LINES_TABLE,
    (WOMAN,),
    (
        _CASEID,
        Field("S119", "idioma_materno"),
        Field("S119D", "etnicidad_mujer"),
        Field("S239C", "tiene_dni"),
        Field("Q1479E_A", "conoce_sintoma_anemia_cansancio"),
        Field("Q1479F_A", "conoce_alimento_anemia_carnes_rojas"),
    ),
    lenient=True,
    respelling=SPACES_AS_UNDERSCORES,
)
REC21 = Layout(
    "REC21",
    "births",
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("BIDX", BIRTH),
        Field("B4", "sexo_bebe"),
        Field("B5", "bebe_esta_vivo"),
        Field("B11", "intervalo_nacimiento_anterior_meses"),
        Field("B16", MEMBER, TEXT),
    ),
)
RE223132 = Layout(
    "RE223132",
    "women",
    (WOMAN,),
    (
        _CASEID,
        Field("V201", "total_hijos_nacidos"),
        Field("V212", "edad_mujer_primer_parto"),
        Field("V213", "mujer_actualmente_embarazada"),
        Field("V302", "mujer_uso_anticonceptivo_alguna_vez"),
    ),
)
REC41 = Layout(
    "REC41",
    "deliveries",
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("MIDX", BIRTH),
        Field("M14", "controles_prenatales_num"),
        Field("M15", "lugar_parto"),
        Field("M17", "parto_fue_cesarea"),
        Field("M19", "peso_bebe_nacimiento_gr", DECIMAL),
        Field("M45", "consumio_suplemento_hierro_embarazo"),
        Field("M70", "bebe_tuvo_control_medico_1er_mes"),
    ),
)
REC94 = Layout(
    "REC94",
    "child_records",
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("IDX94", BIRTH),
        Field("S413", "madre_afiliada_sis_embarazo"),
        Field("S426GB", "complicacion_parto_sangrado_excesivo"),
        Field("S427DA", "complicacion_postparto_sangrado_intenso"),
        Field("Q1422A_A", "se_hizo_prueba_anemia_embarazo"),
        Field("Q1422A_B", "dx_anemia_embarazo"),
        Field("Q1422A_C", "recibio_tratamiento_hierro_embarazo"),
        Field("Q1422A_D", "cumplio_tratamiento_hierro_embarazo"),
    ),
    lenient=True,
    respelling=SPACES_AS_UNDERSCORES,
)
REC43 = Layout(
    "REC43",
    "child_records",
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("HIDX", BIRTH),
        Field("H1", "tiene_carnet_salud"),
        Field("H9", "vacuna_sarampion"),
        Field("H11", "tuvo_diarrea_ult_2_semanas"),
        Field("H22", "tuvo_fiebre_ult_2_semanas"),
        Field("H31", "tuvo_tos_ult_2_semanas"),
        Field("H42", "tomo_suplemento_hierro"),
    ),
    lenient=True,
    respelling=WITHOUT_SEPARATORS,
)
REC95 = Layout(
    "REC95",
    "child_records",
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("IDX95", BIRTH),
        Field("S466", "tuvo_control_cred"),
        Field("S465EA", "consumio_hierro_jarabe_ult_7_dias"),
        Field("S465EB", "consumio_micronutrientes_ult_7_dias"),
        Field("Q1465ED_CC_B", "dx_anemia_bebe"),
    ),
    lenient=True,
    respelling=WITHOUT_SEPARATORS,
)
DIT = Layout(
    "DIT",
    "child_records",
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("BIDX", BIRTH),
        Field("Q1478", "edad_meses_eval_desarrollo"),
    ),
    lenient=True,
    respelling=WITHOUT_SEPARATORS,
)
REC42 = Layout(
    "REC42",
    "mother_measures",
    (WOMAN,),
    (
        _CASEID,
        Field("V437", "madre_peso_kg", DECIMAL),
        Field("V438", "madre_talla_cm", DECIMAL),
        Field("V445", "madre_imc", DECIMAL),
        Field("V456", "madre_hemoglobina_ajustada", DECIMAL),
        Field("V457", "madre_nivel_anemia"),
        Field("V414H", "dieta_nino_carnes_ayer"),
        Field("V414G", "dieta_nino_huevos_ayer"),
    ),
)
RE516171 = Layout(
    "RE516171",
    "women",
    (WOMAN,),
    (
        _CASEID,
        Field("V501", "estado_civil"),
        Field("V511", "edad_primera_union"),
        Field("V602", "deseo_mas_hijos"),
        Field("V701", "educacion_pareja"),
        Field("V714", "mujer_trabaja_actualmente"),
        Field("V739", "quien_decide_gastos_mujer"),
        Field("V743A", "decision_sobre_su_salud"),
        Field("V743B", "decision_sobre_compras_grandes"),
        Field("V744A", "justifica_golpear_si_sale_sin_avisar"),
    ),
)
RE758081 = Layout(
    "RE758081",
    LINES_TABLE,
    (WOMAN,),
    (
        _CASEID,
        Field("V751", "ha_oido_hablar_sida"),
        Field("V754BP", "conoce_riesgo_relaciones_sexuales"),
        Field("V754CP", "conoce_uso_condon_previene_sida"),
        Field("V781", "se_hizo_prueba_vih"),
        Field("V825", "compraria_alimentos_vendedor_con_vih"),
    ),
)
REC82 = Layout(
    "REC82",
    LINES_TABLE,
    (WOMAN, "calendario_num_columna"),
    (
        _CASEID,
        Field("VCOL", "calendario_num_columna"),
        Field("VCAL", "calendario_data_string", TEXT),
    ),
)
REC84DV = Layout(
    "REC84DV",
    "women",
    (WOMAN,),
    (
        _CASEID,
        Field("D101A", "pareja_celoso_si_habla_con_otro_hombre"),
        Field("D101E", "pareja_insiste_en_saber_donde_va"),
        Field("D103A", "pareja_la_humilla"),
        Field("D104", "sufrio_violencia_emocional"),
        Field("D105A", "sufrio_violencia_fisica_empujon"),
        Field("D105H", "sufrio_violencia_sexual_forzada"),
        Field("D121", "padre_golpeo_a_madre"),
    ),
)
REC83 = Layout("REC83", "women", (), (_CASEID,))
RECH5 = Layout(
    "RECH5",
    LINES_TABLE,
    (HOUSEHOLD, MEMBER),
    (
        _HHID,
        Field("HAD", MEMBER, TEXT),
        Field("HA1", "edad_mujer_medicion"),
        Field("HA2", "peso_kg_mujer", DECIMAL),
        Field("HA3", "talla_cm_mujer", DECIMAL),
        Field("HA40", "imc_mujer", DECIMAL),
        Field("HA53", "hemoglobina_mujer", DECIMAL),
        Field("HA57", "anemia_nivel_mujer"),
    ),
)
RECH6 = Layout(
    "RECH6",
    LINES_TABLE,
    (HOUSEHOLD, MEMBER),
    (
        _HHID,
        Field("HC0", MEMBER, TEXT),
        Field("HC1", "edad_meses_nino"),
        Field("HC2", "peso_kg_nino", DECIMAL),
        Field("HC3", "talla_cm_nino", DECIMAL),
        Field("HC53", "hemoglobina_nino", DECIMAL),
        Field("HC57", "anemia_nivel_nino"),
    ),
)
DISCIPLINE = Layout(
    "REC93DVdisciplina",
    LINES_TABLE,
    (WOMAN, BIRTH),
    (
        _CASEID,
        Field("Q1035NO", BIRTH),
        Field("Q1036N", "quien_corrige_al_nino", TEXT),
        Field("Q1037M", "disciplina_madre_explica_conducta", TEXT),
        Field("Q1037P", "disciplina_padre_castigo_fisico", TEXT),
        Field("Q1040A", "nino_presente_violencia_empujon"),
        Field("Q1040C", "nino_presente_violencia_golpe_puno"),
    ),
)
CSALUD01 = Layout(
    "CSALUD01",
    LINES_TABLE,
    (HOUSEHOLD, MEMBER),
    (
        _HHID,
        Field("QSNUMERO", MEMBER, TEXT),
        Field("QS102", "dx_hipertension"),
        Field("QS109", "dx_diabetes"),
        Field("QS201", "fumo_ultimos_30_dias"),
        Field("QS210", "consumio_alcohol_ultimos_30_dias"),
        Field("QS700A", "salud_mental_poco_interes"),
        Field("QS700B", "salud_mental_deprimido"),
    ),
)
CSALUD08 = Layout(
    "CSALUD08",
    LINES_TABLE,
    (HOUSEHOLD, MEMBER),
    (
        _HHID,
        Field("QS801", MEMBER, TEXT),
        Field("QS803", "nino_atendido_por_odontologo"),
        Field("QS811", "nino_cepilla_dientes_veces_dia"),
        Field("QS817", "nino_evaluado_de_la_vista"),
        Field("QS820", "nino_dx_problema_vision"),
        Field("QS835", "nino_golpeado_por_estudiante"),
    ),
)
PROGRAMS = Layout(
    "Programas Sociales x Hogar",
    LINES_TABLE,
    (HOUSEHOLD,),
    (
        _HHID,
        Field("QH91", "hogar_beneficiario_beca18"),
        Field("QH93", "hogar_beneficiario_trabaja_peru"),
        Field("QH95", "hogar_beneficiario_juntos"),
        Field("QH99", "hogar_beneficiario_pension65"),
        Field("QH101", "hogar_recibe_vaso_de_leche"),
        Field("QH103", "hogar_recibe_comedor_popular"),
        Field("QH106", "hogar_recibe_cuna_mas"),
    ),
    lenient=True,
    encoding="ISO-8859-1",
)

LAYOUTS = (
    RECH0,
    RECH1,
    RECH4,
    RECH23,
    REC0111,
    REC91,
    REC21,
    RE223132,
    REC41,
    REC94,
    REC43,
    REC95,
    DIT,
    REC42,
    RE516171,
    RE758081,
    REC82,
    REC84DV,
    REC83,
    RECH5,
    RECH6,
    DISCIPLINE,
    CSALUD01,
    CSALUD08,
    PROGRAMS,
)
LINE_LAYOUTS = tuple(layout for layout in LAYOUTS if layout.arrives_as_lines)
CELL_LAYOUTS = tuple(layout for layout in LAYOUTS if not layout.arrives_as_lines)
RECORD_TABLES = tuple(dict.fromkeys(layout.table for layout in LAYOUTS))

# Province lookup table; latitude and longitude are those of the provincial capital.
PROVINCE_FIELDS = (
    Field("inei", "ubigeo_prov", TEXT),
    *(Field(name, name, TEXT) for name in ("departamento", "macroregion_inei")),
    *(
        Field(name, name, DECIMAL)
        for name in (
            "pob_densidad_2020",
            "latitude",
            "longitude",
            "indice_densidad_estado",
            "indice_vulnerabilidad_alimentaria",
            "idh_2019",
            "pct_pobreza_total",
            "pct_pobreza_extrema",
        )
    ),
)
