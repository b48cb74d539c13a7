"""The declared schema of a match document, covering every section that contains data.

Display-only sections are omitted. Readers parse only the part of this schema that they use.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# Objects that the feed may also send as a scalar, mapped to the field that the scalar populates.
SHORTHAND_FIELDS = {"Stadium": "name", "Attendance": "number"}


def _struct(**members: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in members.items()]
    )


def _struct_array(**members: DataType) -> ArrayType:
    return ArrayType(_struct(**members))


def _map(value_type: DataType) -> MapType:
    return MapType(STRING, value_type)


_NAMED = _struct(id=ID, name=STRING)
_COLORS = _struct(home=STRING, away=STRING)
_LISTED_STATUS = _struct(finished=BOOLEAN, cancelled=BOOLEAN, scoreStr=STRING)

_GENERAL = _struct(
    matchId=ID,
    matchName=STRING,
    matchRound=STRING,
    coverageLevel=STRING,
    leagueId=ID,
    leagueName=STRING,
    leagueRoundName=STRING,
    countryCode=STRING,
    parentLeagueId=ID,
    parentLeagueName=STRING,
    parentLeagueSeason=STRING,
    homeTeam=_NAMED,
    awayTeam=_NAMED,
    matchTimeUTCDate=TIMESTAMP,
    matchTimeUTC=STRING,
    started=BOOLEAN,
    finished=BOOLEAN,
    teamColors=_struct(
        darkMode=_COLORS, lightMode=_COLORS, fontDarkMode=_COLORS, fontLightMode=_COLORS
    ),
)

_EVENTS = _struct_array(
    type=STRING,
    time=INTEGER,
    timeStr=STRING,
    overloadTime=INTEGER,
    eventId=ID,
    player=_NAMED,
    isHome=BOOLEAN,
    ownGoal=BOOLEAN,
    newScore=ArrayType(INTEGER),
    assistPlayerId=ID,
    card=STRING,
    minutesAddedInput=INTEGER,
    swap=ArrayType(_NAMED),
    goalDescription=STRING,
    halfStrShort=STRING,
    isPenaltyShootoutEvent=BOOLEAN,
)

_HEADER = _struct(
    teams=_struct_array(id=ID, name=STRING, score=INTEGER),
    status=_struct(
        utcTime=TIMESTAMP,
        finished=BOOLEAN,
        started=BOOLEAN,
        cancelled=BOOLEAN,
        awarded=BOOLEAN,
        scoreStr=STRING,
    ),
    events=_struct(
        homeTeamGoals=_map(_EVENTS),
        awayTeamGoals=_map(_EVENTS),
        homeTeamRedCards=_map(_EVENTS),
        awayTeamRedCards=_map(_EVENTS),
    ),
)

_PLAYERS = _struct_array(
    id=ID,
    name=STRING,
    firstName=STRING,
    lastName=STRING,
    age=INTEGER,
    countryName=STRING,
    countryCode=STRING,
    positionId=INTEGER,
    usualPlayingPositionId=INTEGER,
    shirtNumber=STRING,
    isCaptain=BOOLEAN,
    performance=_struct(
        rating=DOUBLE,
        substitutionEvents=_struct_array(type=STRING, time=INTEGER, reason=STRING),
    ),
    unavailability=_struct(type=STRING, expectedReturn=STRING),
)
_LINEUP = _struct(
    id=ID,
    name=STRING,
    formation=STRING,
    coach=_NAMED,
    starters=_PLAYERS,
    subs=_PLAYERS,
    unavailable=_PLAYERS,
)

# Stat values are kept as strings because some are formatted like "412 (86%)".
_STAT_ITEMS = _struct_array(
    key=STRING, title=STRING, type=STRING, stats=ArrayType(STRING), highlighted=STRING
)
_PERIOD = _struct(stats=_struct_array(title=STRING, stats=_STAT_ITEMS))

_SHOTS = _struct_array(
    id=ID,
    eventType=STRING,
    teamId=ID,
    playerId=ID,
    playerName=STRING,
    x=DOUBLE,
    y=DOUBLE,
    min=INTEGER,
    minAdded=INTEGER,
    isBlocked=BOOLEAN,
    isOnTarget=BOOLEAN,
    expectedGoals=DOUBLE,
    expectedGoalsOnTarget=DOUBLE,
    shotType=STRING,
    situation=STRING,
    period=STRING,
    isOwnGoal=BOOLEAN,
    keeperId=ID,
    blockedX=DOUBLE,
    blockedY=DOUBLE,
    goalCrossedY=DOUBLE,
    goalCrossedZ=DOUBLE,
    onGoalShot=_struct(x=DOUBLE, y=DOUBLE),
    isSavedOffLine=BOOLEAN,
    isFromInsideBox=BOOLEAN,
)

_PLAYER_STAT = _struct(
    key=STRING, stat=_struct(value=DOUBLE, total=DOUBLE, type=STRING)
)
_PLAYER_STATS = _struct(
    id=ID,
    name=STRING,
    teamId=ID,
    isGoalkeeper=BOOLEAN,
    stats=_struct_array(title=STRING, key=STRING, stats=_map(_PLAYER_STAT)),
    shotmap=_SHOTS,
)

_FORM_TEAM = _struct(id=ID, name=STRING, isOurTeam=BOOLEAN)
_FORM = _struct_array(
    result=INTEGER,
    resultString=STRING,
    date=_struct(utcTime=TIMESTAMP),
    score=STRING,
    home=_FORM_TEAM,
    away=_FORM_TEAM,
)

_MATCH_FACTS = _struct(
    infoBox=_struct(
        Stadium=_struct(
            name=STRING, city=STRING, country=STRING, lat=DOUBLE, long=DOUBLE
        ),
        Attendance=_struct(number=INTEGER),
        Referee=_struct(text=STRING, name=STRING, country=STRING),
    ),
    events=_struct(events=_EVENTS),
    teamForm=ArrayType(_FORM),
    matchesInRound=_struct_array(
        id=ID,
        utcTime=TIMESTAMP,
        roundName=STRING,
        home=_NAMED,
        away=_NAMED,
        status=_LISTED_STATUS,
        homeScore=INTEGER,
        awayScore=INTEGER,
    ),
)

_HEAD_TO_HEAD = _struct(
    summary=ArrayType(INTEGER),
    matches=_struct_array(
        time=_struct(utcTime=TIMESTAMP),
        league=_NAMED,
        home=_NAMED,
        away=_NAMED,
        status=_LISTED_STATUS,
    ),
)

_LOCATION = _struct(
    address=_struct(addressLocality=STRING), latitude=DOUBLE, longitude=DOUBLE
)

MATCH_DOCUMENT = _struct(
    general=_GENERAL,
    header=_HEADER,
    content=_struct(
        matchFacts=_MATCH_FACTS,
        lineup=_struct(homeTeam=_LINEUP, awayTeam=_LINEUP),
        stats=_struct(Periods=_map(_PERIOD)),
        shotmap=_struct(shots=_SHOTS),
        playerStats=_map(_PLAYER_STATS),
        h2h=_HEAD_TO_HEAD,
    ),
    seo=_struct(
        eventJSONLD=_struct(location=_LOCATION, latitude=DOUBLE, longitude=DOUBLE)
    ),
)
