"""The sports-federation model: one configuration per source entity.

Each entity declares its delivered schema, business key, silver prefix, the mapping from source
to silver names, the foreign surrogates it derives and the business names of its gold view.
The operators take these as arguments, so another domain is another set of configs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

L, S, D, T, B, F64, I = LongType(), StringType(), DateType(), TimestampType(), BooleanType(), DoubleType(), IntegerType()

# Delivery columns that end every landing row: landing path, file write time, row index.
DELIVERY_COLUMNS = ("source_file", "file_modified_at", "file_row")
DELIVERY_FIELDS = [StructField("source_file", S), StructField("file_modified_at", T), StructField("file_row", L)]

# Ingest columns added in bronze.
INGEST_TS, INGEST_DATE, SOURCE_FILE = "_ingest_ts", "_ingest_date", "_source_file"
START_AT, END_AT = "__START_AT", "__END_AT"


@dataclass(frozen=True)
class Entity:
    """A source table and its bronze, silver and gold shapes."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    business_key: tuple[str, ...]
    prefix: str | None = None
    # source column -> silver column, in silver order
    mapping: tuple[tuple[str, str], ...] = ()
    # (silver surrogate name, source column) for parents
    foreign_keys: tuple[tuple[str, str], ...] = ()
    # silver column -> gold column, in gold order
    gold: tuple[tuple[str, str], ...] = ()
    # parity bronze mode: "first" row per key, or one row per key and ingest date ("daily")
    bronze_dedup: str = "first"
    not_null_rules: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> StructType:
        """The delivered schema: source columns, then the delivery columns."""
        return StructType([StructField(n, t) for n, t in self.columns] + DELIVERY_FIELDS)

    @property
    def source_schema(self) -> StructType:
        return StructType([StructField(n, t) for n, t in self.columns])

    @property
    def source_columns(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def rk(self) -> str:
        return f"{self.prefix}_Rk"

    def silver_name(self, source: str) -> str:
        return dict(self.mapping)[source]

    @property
    def silver_key(self) -> tuple[str, ...]:
        return tuple(self.silver_name(c) for c in self.business_key)

    @property
    def surrogate_columns(self) -> list[str]:
        return [self.rk] + [fk for fk, _ in self.foreign_keys]

    @property
    def rules(self) -> tuple[str, ...]:
        """Bronze not-null rules: the business key columns unless listed explicitly."""
        return self.not_null_rules or self.business_key


def _entity(name, columns, key, prefix=None, mapping=(), fks=(), gold=(), dedup="first", rules=()):
    return Entity(name, tuple(columns), tuple(key), prefix, tuple(mapping), tuple(fks), tuple(gold), dedup, tuple(rules))


ADDRESSES = _entity(
    "addresses",
    [("address_id", L), ("street_address", S), ("postal_code", S), ("municipality_name", S),
     ("county_name", S), ("country", S), ("latitude", F64), ("longitude", F64)],
    ["address_id"],
    "ADR",
    [("address_id", "ADR_Address_Id"), ("country", "ADR_Country_Code"), ("county_name", "ADR_County_Name"),
     ("latitude", "ADR_Latitude_Dec"), ("longitude", "ADR_Longitude_Dec"),
     ("municipality_name", "ADR_Municipality_Name"), ("postal_code", "ADR_PostalCode_Code"),
     ("street_address", "ADR_StreetAddress_Desc")],
    [],
    [("ADR_Address_Id", "address_id"), ("ADR_StreetAddress_Desc", "street_address"),
     ("ADR_PostalCode_Code", "postal_code"), ("ADR_Municipality_Name", "municipality"),
     ("ADR_County_Name", "county"), ("ADR_Country_Code", "country"), ("ADR_Latitude_Dec", "latitude"),
     ("ADR_Longitude_Dec", "longitude")],
)

SPORT_TYPES = _entity(
    "sport_types",
    [("sport_type_id", L), ("sport_type_name", S), ("is_outdoor", B), ("season_peak", S),
     ("sport_mode", S), ("popularity_weight", F64)],
    ["sport_type_id"],
    "SPTP",
    [("sport_type_id", "SPTP_SportType_Id"), ("sport_type_name", "SPTP_SportType_Name"),
     ("sport_mode", "SPTP_SportMode_Code"), ("season_peak", "SPTP_SeasonPeak_Code"),
     ("is_outdoor", "SPTP_IsOutdoor_Flag"), ("popularity_weight", "SPTP_PopularityWeight_Dec")],
    [],
    [("SPTP_SportType_Id", "sport_type_id"), ("SPTP_SportType_Name", "sport_type_name"),
     ("SPTP_SportMode_Code", "sport_mode"), ("SPTP_SeasonPeak_Code", "season_peak"),
     ("SPTP_IsOutdoor_Flag", "is_outdoor"), ("SPTP_PopularityWeight_Dec", "popularity_weight")],
)

MEMBERS = _entity(
    "members",
    [("member_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("nationality", S),
     ("country_of_birth", S), ("moved_to_norway", B), ("moved_to_norway_year", I), ("address_id", L),
     ("email", S), ("birth_date", D), ("created_at", D), ("phone", S), ("marketing_opt_in", B)],
    ["member_id"],
    "MEM",
    [("member_id", "MEM_Member_Id"), ("first_name", "MEM_FirstName_Name"), ("last_name", "MEM_LastName_Name"),
     ("gender", "MEM_Gender_Code"), ("nationality", "MEM_Nationality_Name"),
     ("country_of_birth", "MEM_CountryOfBirth_Name"), ("moved_to_norway", "MEM_HasRelocated_Flag"),
     ("moved_to_norway_year", "MEM_RelocationYear_No"), ("address_id", "MEM_Address_Id"),
     ("email", "MEM_Email_Desc"), ("birth_date", "MEM_BirthDate_Dt"), ("created_at", "MEM_CreatedAt_Ts"),
     ("phone", "MEM_Phone_Desc"), ("marketing_opt_in", "MEM_AcceptsMarketing_Flag")],
    [("MEM_ADR_Rk", "address_id")],
    [("MEM_Member_Id", "member_id"), ("MEM_FirstName_Name", "first_name"), ("MEM_LastName_Name", "last_name"),
     ("MEM_Gender_Code", "gender"), ("MEM_Nationality_Name", "nationality"),
     ("MEM_CountryOfBirth_Name", "country_of_birth"), ("MEM_HasRelocated_Flag", "has_relocated"),
     ("MEM_RelocationYear_No", "relocation_year"), ("MEM_Address_Id", "address_id"), ("MEM_Email_Desc", "email"),
     ("MEM_BirthDate_Dt", "birth_date"), ("MEM_CreatedAt_Ts", "created_at"), ("MEM_Phone_Desc", "phone"),
     ("MEM_AcceptsMarketing_Flag", "accepts_marketing")],
    dedup="daily",
)

CLUBS = _entity(
    "clubs",
    [("club_id", L), ("club_name", S), ("club_type", S), ("address_id", L), ("website", S),
     ("created_at", D), ("founded_year", L), ("division", S), ("is_active", B)],
    ["club_id"],
    "CLB",
    [("club_id", "CLB_Club_Id"), ("club_name", "CLB_Club_Name"), ("club_type", "CLB_ClubType_Code"),
     ("address_id", "CLB_Address_Id"), ("website", "CLB_Website_Desc"), ("created_at", "CLB_CreatedAt_Ts"),
     ("founded_year", "CLB_FoundedYear_No"), ("division", "CLB_Division_Code"), ("is_active", "CLB_IsActive_Flag")],
    [("CLB_ADR_Rk", "address_id")],
    [("CLB_Club_Id", "club_id"), ("CLB_Club_Name", "club_name"), ("CLB_ClubType_Code", "club_type"),
     ("CLB_Address_Id", "address_id"), ("CLB_Website_Desc", "website"), ("CLB_CreatedAt_Ts", "created_at"),
     ("CLB_FoundedYear_No", "founded_year"), ("CLB_Division_Code", "division"), ("CLB_IsActive_Flag", "is_active")],
)

CLUB_SPORTS = _entity(
    "club_sports",
    [("club_id", L), ("sport_type_id", L)],
    ["club_id", "sport_type_id"],
    "CLSP",
    [("club_id", "CLSP_Club_Id"), ("sport_type_id", "CLSP_SportType_Id")],
    [("CLSP_CLB_Rk", "club_id"), ("CLSP_SPTP_Rk", "sport_type_id")],
    [("CLSP_Club_Id", "club_id"), ("CLSP_SportType_Id", "sport_type_id")],
)

AFFILIATIONS = _entity(
    "affiliations",
    [("affiliation_id", L), ("member_id", L), ("club_id", L), ("start_date", D), ("end_date", D),
     ("reason", S), ("created_at", T), ("updated_at", T)],
    ["affiliation_id"],
    "AFF",
    [("affiliation_id", "AFF_Affiliation_Id"), ("member_id", "AFF_Member_Id"), ("club_id", "AFF_Club_Id"),
     ("start_date", "AFF_StartDate_Dt"), ("end_date", "AFF_EndDate_Dt"), ("reason", "AFF_Reason_Desc"),
     ("created_at", "AFF_CreatedAt_Ts"), ("updated_at", "AFF_UpdatedAt_Ts")],
    [("AFF_MEM_Rk", "member_id"), ("AFF_CLB_Rk", "club_id")],
    [("AFF_Affiliation_Id", "affiliation_id"), ("AFF_Member_Id", "member_id"), ("AFF_Club_Id", "club_id"),
     ("AFF_StartDate_Dt", "start_date"), ("AFF_EndDate_Dt", "end_date"), ("AFF_Reason_Desc", "reason"),
     ("AFF_CreatedAt_Ts", "created_at"), ("AFF_UpdatedAt_Ts", "updated_at")],
    dedup="daily",
)

MEMBERSHIPS = _entity(
    "memberships",
    [("membership_id", L), ("member_id", L), ("membership_type", S), ("status", S), ("start_date", D),
     ("end_date", D), ("price_nok", L), ("created_at", T), ("updated_at", T)],
    ["membership_id"],
    "MEMB",
    [("membership_id", "MEMB_Membership_Id"), ("member_id", "MEMB_Member_Id"),
     ("membership_type", "MEMB_MembershipType_Code"), ("status", "MEMB_Status_Code"),
     ("start_date", "MEMB_StartDate_Dt"), ("end_date", "MEMB_EndDate_Dt"), ("price_nok", "MEMB_PriceNok_Dec"),
     ("created_at", "MEMB_CreatedAt_Ts"), ("updated_at", "MEMB_UpdatedAt_Ts")],
    [("MEMB_MEM_Rk", "member_id")],
    [("MEMB_Membership_Id", "membership_id"), ("MEMB_Member_Id", "member_id"),
     ("MEMB_MembershipType_Code", "membership_type"), ("MEMB_Status_Code", "status"),
     ("MEMB_StartDate_Dt", "start_date"), ("MEMB_EndDate_Dt", "end_date"), ("MEMB_PriceNok_Dec", "price_nok"),
     ("MEMB_CreatedAt_Ts", "created_at"), ("MEMB_UpdatedAt_Ts", "updated_at")],
    dedup="daily",
)

MEMBERSHIP_PAYMENTS = _entity(
    "membership_payments",
    [("payment_id", L), ("membership_id", L), ("member_id", L), ("amount_nok", L), ("currency", S),
     ("method", S), ("status", S), ("attempt", L), ("created_at", T), ("paid_at", T), ("updated_at", T)],
    ["payment_id"],
    "MEPA",
    [("payment_id", "MEPA_Payment_Id"), ("membership_id", "MEPA_Membership_Id"), ("member_id", "MEPA_Member_Id"),
     ("amount_nok", "MEPA_AmountNok_Dec"), ("currency", "MEPA_Currency_Code"), ("method", "MEPA_Method_Code"),
     ("status", "MEPA_Status_Code"), ("attempt", "MEPA_Attempt_No"), ("created_at", "MEPA_CreatedAt_Ts"),
     ("paid_at", "MEPA_PaidAt_Ts"), ("updated_at", "MEPA_UpdatedAt_Ts")],
    [("MEPA_MEM_Rk", "member_id"), ("MEPA_MEMB_Rk", "membership_id")],
    [("MEPA_Payment_Id", "payment_id"), ("MEPA_Membership_Id", "membership_id"), ("MEPA_Member_Id", "member_id"),
     ("MEPA_AmountNok_Dec", "amount_nok"), ("MEPA_Currency_Code", "currency"), ("MEPA_Method_Code", "method"),
     ("MEPA_Status_Code", "status"), ("MEPA_Attempt_No", "attempt"), ("MEPA_CreatedAt_Ts", "created_at"),
     ("MEPA_PaidAt_Ts", "paid_at"), ("MEPA_UpdatedAt_Ts", "updated_at")],
    dedup="daily",
)

COMPETITIONS = _entity(
    "competitions",
    [("competition_id", L), ("name", S), ("sport_type_id", L), ("host_club_id", L), ("address_id", L),
     ("venue", S), ("level", S), ("status", S), ("capacity", L), ("start_date", D), ("end_date", D),
     ("registration_deadline", D), ("created_at", T), ("updated_at", T), ("entry_fee_nok", L),
     ("prize_pool_nok", L), ("is_outdoor", B)],
    ["competition_id"],
    "COMP",
    [("competition_id", "COMP_Competition_Id"), ("name", "COMP_Competition_Name"),
     ("sport_type_id", "COMP_SportType_Id"), ("host_club_id", "COMP_HostClub_Id"),
     ("address_id", "COMP_Address_Id"), ("venue", "COMP_Venue_Desc"), ("level", "COMP_Level_Code"),
     ("status", "COMP_Status_Code"), ("capacity", "COMP_Capacity_No"), ("start_date", "COMP_StartDate_Dt"),
     ("end_date", "COMP_EndDate_Dt"), ("registration_deadline", "COMP_RegistrationDeadline_Dt"),
     ("created_at", "COMP_CreatedAt_Ts"), ("updated_at", "COMP_UpdatedAt_Ts"),
     ("entry_fee_nok", "COMP_EntryFeeNok_Dec"), ("prize_pool_nok", "COMP_PrizePoolNok_Dec"),
     ("is_outdoor", "COMP_IsOutdoor_Flag")],
    [("COMP_ADR_Rk", "address_id"), ("COMP_CLB_Rk", "host_club_id"), ("COMP_SPTP_Rk", "sport_type_id")],
    [("COMP_Competition_Id", "competition_id"), ("COMP_Competition_Name", "competition_name"),
     ("COMP_SportType_Id", "sport_type_id"), ("COMP_HostClub_Id", "host_club_id"),
     ("COMP_Address_Id", "address_id"), ("COMP_Venue_Desc", "venue"), ("COMP_Level_Code", "level"),
     ("COMP_Status_Code", "status"), ("COMP_Capacity_No", "capacity"), ("COMP_StartDate_Dt", "start_date"),
     ("COMP_EndDate_Dt", "end_date"), ("COMP_RegistrationDeadline_Dt", "registration_deadline"),
     ("COMP_CreatedAt_Ts", "created_at"), ("COMP_UpdatedAt_Ts", "updated_at"),
     ("COMP_EntryFeeNok_Dec", "entry_fee_nok"), ("COMP_PrizePoolNok_Dec", "prize_pool_nok"),
     ("COMP_IsOutdoor_Flag", "is_outdoor")],
)

COMPETITION_WAITLIST = _entity(
    "competition_waitlist",
    [("waitlist_id", L), ("competition_id", L), ("member_id", L), ("club_id", L), ("added_at", T),
     ("status", S), ("promoted_participation_id", L), ("updated_at", T)],
    ["waitlist_id"],
    "COWL",
    [("waitlist_id", "COWL_Waitlist_Id"), ("competition_id", "COWL_Competition_Id"),
     ("member_id", "COWL_Member_Id"), ("club_id", "COWL_Club_Id"), ("added_at", "COWL_AddedAt_Ts"),
     ("status", "COWL_Status_Code"), ("promoted_participation_id", "COWL_PromotedParticipation_Id"),
     ("updated_at", "COWL_UpdatedAt_Ts")],
    [("COWL_COMP_Rk", "competition_id"), ("COWL_MEM_Rk", "member_id"), ("COWL_CLB_Rk", "club_id"),
     ("COWL_PART_Rk", "promoted_participation_id")],
    [("COWL_Waitlist_Id", "waitlist_id"), ("COWL_Competition_Id", "competition_id"),
     ("COWL_Member_Id", "member_id"), ("COWL_Club_Id", "club_id"), ("COWL_AddedAt_Ts", "added_at"),
     ("COWL_Status_Code", "status"), ("COWL_PromotedParticipation_Id", "promoted_participation_id"),
     ("COWL_UpdatedAt_Ts", "updated_at")],
    dedup="daily",
)

PARTICIPATION = _entity(
    "participation",
    [("participation_id", L), ("competition_id", L), ("member_id", L), ("club_id", L),
     ("registered_at", T), ("status", S), ("status_updated_at", T), ("source", S), ("bib_number", I)],
    ["participation_id"],
    "PART",
    [("participation_id", "PART_Participation_Id"), ("competition_id", "PART_Competition_Id"),
     ("member_id", "PART_Member_Id"), ("club_id", "PART_Club_Id"), ("registered_at", "PART_RegisteredAt_Ts"),
     ("status", "PART_Status_Code"), ("status_updated_at", "PART_StatusUpdatedAt_Ts"),
     ("source", "PART_Source_Code"), ("bib_number", "PART_BibNumber_No")],
    [("PART_COMP_Rk", "competition_id"), ("PART_MEM_Rk", "member_id"), ("PART_CLB_Rk", "club_id")],
    [("PART_Participation_Id", "participation_id"), ("PART_Competition_Id", "competition_id"),
     ("PART_Member_Id", "member_id"), ("PART_Club_Id", "club_id"), ("PART_RegisteredAt_Ts", "registered_at"),
     ("PART_Status_Code", "status"), ("PART_StatusUpdatedAt_Ts", "status_updated_at"),
     ("PART_Source_Code", "source"), ("PART_BibNumber_No", "bib_number")],
    dedup="daily",
)

RESULTS = _entity(
    "results",
    [("result_id", L), ("participation_id", L), ("score", I), ("time_seconds", I), ("notes", S),
     ("is_official", B), ("recorded_at", T), ("corrected_at", T)],
    ["result_id"],
    "RES",
    [("result_id", "RES_Result_Id"), ("participation_id", "RES_Participation_Id"), ("position", "RES_Position_No"),
     ("score", "RES_Score_No"), ("time_seconds", "RES_TimeSeconds_No"), ("notes", "RES_Notes_Desc"),
     ("is_official", "RES_IsOfficial_Flag"), ("recorded_at", "RES_RecordedAt_Ts"),
     ("corrected_at", "RES_CorrectedAt_Ts")],
    [("RES_PART_Rk", "participation_id")],
    [("RES_Result_Id", "result_id"), ("RES_Participation_Id", "participation_id"), ("RES_Position_No", "position"),
     ("RES_Score_No", "score"), ("RES_TimeSeconds_No", "time_seconds"), ("RES_Notes_Desc", "notes"),
     ("RES_IsOfficial_Flag", "is_official"), ("RES_RecordedAt_Ts", "recorded_at"),
     ("RES_CorrectedAt_Ts", "corrected_at")],
)

CLUB_WEATHER_DAILY = _entity(
    "club_weather_daily",
    [("weather_date", D), ("club_id", L), ("station_id", S), ("avg_temp_c", F64), ("precip_mm", F64),
     ("wind_mps", F64), ("snow_cm", F64), ("observed_at", T)],
    ["weather_date", "club_id"],
)

CLUB_WEATHER_MONITORING = _entity(
    "club_weather_monitoring",
    [("club_id", L), ("is_monitored", B), ("station_id", S), ("installed_date", D),
     ("decommissioned_date", D), ("created_at", T)],
    ["club_id"],
)

# What makes up one state of a club's monitoring; the table is landed whole every day.
MONITORING_STATE = ("club_id", "is_monitored", "station_id", "installed_date", "decommissioned_date")

WEATHER_STATIONS = _entity(
    "weather_stations",
    [("station_id", S), ("club_id", L), ("installed_date", D), ("decommissioned_date", D), ("is_active", B)],
    ["station_id"],
)

# Moves and surnames that members report; the members table does not have them yet.
MEMBER_CHANGES = _entity(
    "member_changes",
    [("change_id", L), ("member_id", L), ("new_address_id", L), ("new_last_name", S), ("requested_at", T)],
    ["change_id"],
)

# Entities with a silver history and a gold view, in foreign-key order.
SILVER_ENTITIES: tuple[Entity, ...] = (
    ADDRESSES, SPORT_TYPES, MEMBERS, CLUBS, AFFILIATIONS, MEMBERSHIPS, MEMBERSHIP_PAYMENTS,
    COMPETITIONS, COMPETITION_WAITLIST, PARTICIPATION, RESULTS,
)

ALL_ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in SILVER_ENTITIES + (CLUB_SPORTS, CLUB_WEATHER_DAILY, CLUB_WEATHER_MONITORING, WEATHER_STATIONS, MEMBER_CHANGES)
}

# The delivered tables every daily drop may contain.
DELIVERED_TABLES: tuple[str, ...] = tuple(e.name for e in SILVER_ENTITIES) + ("club_weather_daily",)


def entity(name: str) -> Entity:
    return ALL_ENTITIES[name]


def sql_columns(name: str) -> list[tuple[str, str]]:
    """``(column, kind)`` pairs of an entity's source columns, for SQL forms of its state."""
    return [(n, t.simpleString()) for n, t in entity(name).columns]
